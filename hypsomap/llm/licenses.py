"""Finding licence statements with ordered signature rules, using built-in functions only."""

import json
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hypsomap.llm.documents import select_keyed_texts, lower_ascii
from hypsomap.llm.license_rules import RULES, LicenseRule

_WORD_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_RULE_TABLE_SCHEMA = "array<struct<label: string, pattern: string, priority: int, confidence: double, base: boolean>>"


def scan_licenses(
    docs: DataFrame,
    rules: Sequence[LicenseRule] = RULES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per document: its id, ``n_words``, ``detections``, ``labels`` and ``score``.

    Words are runs of ASCII letters, digits and all characters beyond ASCII. A rule's pattern runs only on texts
    that hold one of its keywords. ``detections`` lists every match in text order, with the words it spans
    (``first_word`` to ``last_word``, from 0). A match is ``suppressed`` if it overlaps one of a higher priority
    or lies within one of the same; of two with the same span the earlier rule wins. ``labels`` are those of the
    matches that are not suppressed or come from a base rule, and ``score`` is the highest confidence among these.

    A null or empty text has no words and scores 0. Repeated rows give one row, a null id is an id like any
    other, and further columns are ignored. Texts are read once and never shuffled.
    """
    table = _nested_literal(
        [rule._asdict() | {"pattern": f" (?:{rule.pattern})(?= )"} for rule in rules],
        _RULE_TABLE_SCHEMA,
    )
    candidates = _find_candidate_rules(
        select_keyed_texts(docs, id_column, text_column), rules
    )
    matches = _flag_suppressed(
        _find_matches(candidates, table), sorted({rule.priority for rule in rules})
    )

    detection = F.struct(
        "first_word", "last_word", "rule", "label", "confidence", "base", "suppressed"
    )
    standing = F.filter(
        "detections",
        lambda found: found.label.isNotNull() & (found.base | ~found.suppressed),
    )
    return (
        matches.groupBy("document", "n_words")
        .agg(
            F.sort_array(
                F.collect_list(F.when(F.col("first_word").isNotNull(), detection))
            ).alias("detections")
        )
        .select(
            F.col("document.id").alias(id_column),
            "n_words",
            "detections",
            F.sort_array(F.array_distinct(standing["label"])).alias("labels"),
            F.coalesce(F.array_max(standing["confidence"]), F.lit(0.0)).alias("score"),
        )
    )


def _nested_literal(value: object, kind: str) -> Column:
    """A nested literal. Catalyst folds it once, whereas ``lit`` would make an expression of every element."""
    return F.from_json(F.lit(json.dumps(value)), kind)


def _find_candidate_rules(texts: DataFrame, rules: Sequence[LicenseRule]) -> DataFrame:
    """A row for each ``rule`` whose keyword a text holds, or one with a null rule if there is none."""
    numbers = defaultdict(list)
    for number, rule in enumerate(rules):
        for keyword in rule.keywords:
            numbers[keyword].append(number)
    gate = _nested_literal(numbers, "map<string, array<int>>")
    opened = F.flatten(
        F.transform(
            F.array_intersect("words", F.map_keys(gate)), lambda keyword: gate[keyword]
        )
    )
    words = F.array_remove(
        F.split(lower_ascii(F.col("text")), _WORD_SEPARATOR_PATTERN), ""
    )
    return (
        texts.select("document", words.alias("words"))
        .select(
            "document",
            F.size("words").cast("long").alias("n_words"),
            F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" ")).alias(
                "spaced"
            ),
            opened.alias("rules"),
        )
        .select(
            "document",
            "n_words",
            "spaced",
            F.explode_outer(F.array_distinct("rules")).alias("rule"),
        )
    )


def _find_matches(candidates: DataFrame, table: Column) -> DataFrame:
    """The span of every match. Rows with a null span keep documents without a match in the result.

    No built-in gives the places of all matches. So the text is cut into gaps and matches by turns, and as each
    word follows one space, a running count of spaces tells where a piece ends.
    """
    entry = table[F.col("rule")]
    pieces = F.split(F.regexp_replace("spaced", entry["pattern"], F.lit("|$0|")), r"\|")
    n_spaces = F.octet_length("piece") - F.octet_length(F.replace("piece", F.lit(" ")))
    so_far = (
        Window.partitionBy("document", "rule")
        .orderBy("turn")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    is_match = F.col("turn") % 2 == 1
    return (
        candidates.select(
            "document",
            "n_words",
            "rule",
            F.posexplode_outer(pieces).alias("turn", "piece"),
        )
        .select("document", "n_words", "rule", "turn", n_spaces.alias("width"))
        .repartition("document")
        .distinct()
        .withColumn("end", F.sum("width").over(so_far))
        .filter(is_match | (F.coalesce("turn", F.lit(0)) == 0))
        .select(
            "document",
            "n_words",
            "rule",
            F.when(is_match, F.col("end") - F.col("width")).alias("first_word"),
            F.when(is_match, F.col("end") - 1).alias("last_word"),
            *(
                entry[name].alias(name)
                for name in ("label", "priority", "confidence", "base")
            ),
        )
    )


def _flag_suppressed(matches: DataFrame, priorities: Sequence[int]) -> DataFrame:
    """Add ``suppressed``, from one sweep along each text and one back, without comparing matches in pairs."""
    order = [F.col("first_word"), -F.col("last_word"), F.col("rule")]
    passed = Window.partitionBy("document").rowsBetween(Window.unboundedPreceding, -1)
    earlier = passed.orderBy(*order)
    later = passed.orderBy(*(term.desc() for term in order))
    own, suppressed = F.col("priority"), F.lit(False)
    for priority in priorities:
        reach = F.max(F.when(own == priority, F.col("last_word"))).over(earlier)
        next_start = F.min(F.when(own == priority, F.col("first_word"))).over(later)
        overlaps = (reach >= F.col("first_word")) | (next_start <= F.col("last_word"))
        suppressed |= ((own < priority) & overlaps) | (
            (own == priority) & (reach >= F.col("last_word"))
        )
    return matches.withColumn("suppressed", F.coalesce(suppressed, F.lit(False)))
