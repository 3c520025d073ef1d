"""Finding benchmark items in documents, even with other numbers, names and units, using built-in functions only.

A text's *template* is its lower-case tokens with a typed placeholder in each *slot*: for a run of numbers, of names
or of units. Windows of templates are joined by their hash, and the windows that line up with an item are then held
to its slots.

Both sides are condensed before they meet. Items that differ only in the values of their slots form a *family*.
A document's matching windows form *excerpts*, and an excerpt is judged once, however many documents have it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hypsomap.llm.documents import (
    select_keyed_texts,
    unique_column_name,
    join_document_results,
)
from hypsomap.operators.skew import Lookup
from hypsomap.runtime.storage import checkpoint

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# A window with fewer words than this besides its slots, such as a row of figures, could come from anywhere.
MIN_PLAIN_WORDS = 3

# A word, a figure, a unit sign, or one character of a script that is written without spaces.
_TOKEN_PATTERN = r"[\p{L}\p{M}&&[^\x{3040}-\x{9FFF}]]++|[0-9]++(?:[.,][0-9]++)*+|[%°\p{Sc}\x{3040}-\x{9FFF}]"

_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
_UNITS = """
    mm cm m km millimeter millimeters centimeter centimeters meter meters metre metres kilometer kilometers kilometre
    kilometres inch inches ft foot feet yard yards mile miles acre acres hectare hectares
    mg g kg gram grams kilogram kilograms ton tons tonne tonnes oz ounce ounces lb lbs pound pounds
    ml l milliliter milliliters liter liters litre litres cup cups pint pints quart quarts gallon gallons
    ms sec second seconds min minute minutes h hr hour hours day days week weeks month months year years
    mph kph knots hz khz mhz watt watts kw kwh volt volts joule joules calorie calories kb mb gb tb
    ° degree degrees celsius fahrenheit kelvin % percent
    $ € £ ¥ ₹ cent cents dollar dollars euro euros yen rupee rupees usd eur gbp
""".split()
# Words that have a capital only because they open a sentence.
_NAME_STOPWORDS = """
    a after all an and answer are as assume at before between but by calculate can choose compute consider determine
    did do does during each every explain find for from given he her his how however if in is it its let my no not
    now of on or our question select she since so solve some suppose that the their then there these they this those
    to today was we were what when where which while who why with write yesterday you your
""".split()

_FILTER_WORD_BITS = 20


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_tokens: int = 13,
    min_share: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row for each place where a document's template lines up with that of an item of ``benchmark``.

    ``benchmark`` has ``item_id`` and ``text``. A row has the ``document`` (``id`` and ``text_hash``), the
    ``item_id``, the document's ``first_token`` and ``last_token`` (from 0), and the ``coverage`` of the item.
    Slots are ``consistent`` if those that are equal in the item are equal in the document, and different names
    stay different. A passage is ``leaked`` if it has ``min_tokens`` tokens of the item, or ``min_share`` of
    them, word for word or with consistent slots; it is ``reparameterised`` if a slot has another value.

    Punctuation and white space do not count, nor does writing an item all in lower or in upper case. "Mary Jane"
    and "twenty-five" are one token each. An item shorter than ``window`` is sought whole. One that is null or has
    fewer than ``MIN_PLAIN_WORDS`` words outside its slots is never found. A family goes by its smallest id, and
    repeated documents are listed once. A passage that several families have in common is judged against each,
    and listed under the one that it leaks and covers best. Only matching windows are shuffled.
    """
    items = checkpoint(_item_windows(benchmark, window))
    widths, longest = items.agg(
        F.collect_set(F.size("roles")), F.max("n_item_tokens")
    ).first()
    matches = _matching_windows(
        select_keyed_texts(docs, id_column, text_column),
        items,
        sorted(widths or [window]),
    )
    matches = checkpoint(_assign_excerpts(matches, reach=longest or window))

    digest = F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "position", "words")) for seed in range(2))
    )
    excerpts = checkpoint(
        matches.groupBy("document", "start").agg(digest.alias("excerpt"))
    )
    firsts = excerpts.groupBy("excerpt").agg(
        F.min(F.struct("document", "start")).alias("first")
    )
    distinct = matches.join(
        firsts.select("excerpt", "first.*").hint("merge"), ["document", "start"]
    )
    passages = _evaluate_alignments(
        distinct.drop("document", "start"), items, min_tokens, min_share
    )
    return (
        Lookup.of(_best_per_span(passages), ["excerpt"])
        .join(excerpts, spread_by="document, start", how="inner")
        .selectExpr(
            "document",
            "start + first AS first_token",
            "start + last AS last_token",
            "verdict.*",
        )
    )


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    **matching,
) -> DataFrame:
    """Add what ``find_benchmark_passages`` finds leaked, with its options in ``matching``, to every row.

    The columns are ``contaminated``, the sorted ``item_ids``, the best ``coverage`` of an item and whether any
    passage is ``reparameterised``. Columns of these names are replaced and all others stay. Null and empty
    texts are clean, as is everything if the benchmark is empty. Ids may be null or repeated.
    """
    leaks = unique_column_name(docs, "leaks")
    found = F.col(leaks)
    return (
        _join_contamination(docs, benchmark, leaks, id_column, text_column, matching)
        .withColumns(
            {
                "contaminated": found.isNotNull(),
                "item_ids": F.coalesce(found["item_ids"], F.array()),
                "coverage": F.coalesce(found["coverage"], F.lit(0.0)),
                "reparameterised": F.coalesce(found["reparameterised"], F.lit(False)),
            }
        )
        .drop(leaks)
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    **matching,
) -> DataFrame:
    """The rows that ``flag_contamination`` calls clean, unchanged."""
    leaks = unique_column_name(docs, "leaks")
    return (
        _join_contamination(docs, benchmark, leaks, id_column, text_column, matching)
        .filter(F.isnull(leaks))
        .drop(leaks)
    )


def _join_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    name: str,
    id_column: str,
    text_column: str,
    matching: dict,
) -> DataFrame:
    leaks = (
        find_benchmark_passages(
            docs, benchmark, id_column=id_column, text_column=text_column, **matching
        )
        .filter("leaked")
        .groupBy("document")
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.max("coverage").alias("coverage"),
            F.bool_or("reparameterised").alias("reparameterised"),
        )
    )
    return join_document_results(docs, leaks, name, id_column, text_column)


def _tokenize(text: Column) -> Column:
    """The lower-case tokens of a text. A slot has its placeholder before each part: ``<name>mary<name>jane``."""

    def marked(token: Column) -> Column:
        word = F.lower(token)
        return (
            F.when(
                token.between("0", ":") | word.isin(_NUMBER_WORDS),
                F.concat(F.lit(NUMBER), word),
            )
            .when(word.isin(_UNITS), F.concat(F.lit(UNIT), word))
            .when(token == word, token)
            .when(
                token.rlike(r"^\p{Lu}\p{Ll}") & ~word.isin(_NAME_STOPWORDS),
                F.concat(F.lit(NAME), word),
            )
            .otherwise(word)
        )

    spaced = F.array_join(
        F.transform(F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0), marked), " "
    )
    return F.split(F.regexp_replace(spaced, r"(<\w+>)(\S*+) (?=\1)", "$1$2"), " ")


def _slot_roles(words: Column) -> Column:
    """For each slot its placeholder and a number that equal values share, and null for other words.

    Names are numbered last, so the other slots have the same roles in a text that has lost its capitals.
    """

    def role(word: Column, values: Column) -> Column:
        return F.when(
            _is_slot(word),
            F.concat(_template_token(word), F.lit(">"), F.array_position(values, word)),
        )

    def slots(kind: str) -> Column:
        return F.filter(words, lambda word: word.startswith(kind))

    # Passed as an array's only element, the values are worked out once and not for every word.
    once = F.array(F.array_distinct(F.concat(slots(NUMBER), slots(UNIT), slots(NAME))))
    return F.transform(
        once, lambda values: F.transform(words, lambda word: role(word, values))
    )[0]


def _sliding_windows(texts: DataFrame, width: Column, *arrays: str) -> DataFrame:
    """A row for each window: its ``position``, its template's ``hash`` and its part of ``words`` and ``arrays``."""
    last = F.size("words") - F.col("width")
    return (
        texts.withColumn(
            "hash", F.transform("words", lambda word: F.xxhash64(_template_token(word)))
        )
        .withColumn("width", width)
        .withColumn(
            "position", F.explode(F.when(last >= 0, F.sequence(F.lit(0), last)))
        )
        .withColumns(
            {
                name: F.slice(name, F.col("position") + 1, "width")
                for name in ("words", "hash", *arrays)
            }
        )
        .withColumn("hash", F.xxhash64("hash"))
    )


def _group_by_template(benchmark: DataFrame) -> DataFrame:
    """Each distinct ``text`` with the smallest ``item_id`` of those that have its template and roles."""
    outline = F.zip_with(
        _slot_roles(F.col("words")), "words", lambda role, word: F.coalesce(role, word)
    )
    items = (
        benchmark.filter("text IS NOT NULL")
        .groupBy("text")
        .agg(F.min("item_id").alias("own_id"))
        .withColumn("words", _tokenize(F.col("text")))
        .select(
            "own_id", "text", F.sha2(F.array_join(outline, " "), 256).alias("family")
        )
    )
    families = Lookup.of(
        items.groupBy("family").agg(F.min("own_id").alias("item_id")), ["family"]
    )
    return families.join(items, spread_by="text").select("item_id", "text")


def _item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """The windows of each item as written, and of its lower-case form for copies that have lost their capitals."""
    readings = F.array_distinct(
        F.array(_tokenize(F.col("text")), _tokenize(F.lower("text")))
    )
    items = (
        _group_by_template(benchmark)
        .select("item_id", F.explode(readings).alias("words"))
        .withColumns(
            {"roles": _slot_roles(F.col("words")), "n_item_tokens": F.size("words")}
        )
    )
    return (
        _sliding_windows(items, F.least("n_item_tokens", F.lit(window)), "roles")
        .filter(F.size("roles") - F.size(F.array_compact("roles")) >= MIN_PLAIN_WORDS)
        .select(
            "hash",
            "item_id",
            "n_item_tokens",
            F.col("position").alias("item_position"),
            "roles",
            _wording_hash(),
        )
    )


def _matching_windows(
    texts: DataFrame, item_windows: DataFrame, widths: list[int]
) -> DataFrame:
    """The windows of documents whose template any item has, each once."""
    known = Lookup.of(item_windows.select("hash").distinct(), ["hash"])
    windows = _sliding_windows(
        texts.select("document", _tokenize(F.col("text")).alias("words")),
        F.explode(F.lit(widths)),
    )
    windows = windows.drop("width")
    if not known.is_small:
        windows = checkpoint(_prefilter_by_bitmap(windows, known.rows))
    return known.join(windows, spread_by="document, position", how="inner").distinct()


def _prefilter_by_bitmap(windows: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Drop most windows that no item has before they are shuffled, by a bitmap of 8 MiB at most."""
    word = F.shiftrightunsigned("hash", 64 - _FILTER_WORD_BITS)
    bit = F.expr("shiftleft(1L, int(hash & 63))")
    bitmap = item_windows.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits"))
    return windows.join(
        F.broadcast(bitmap),
        (word == F.col("word")) & (bit.bitwiseAND(F.col("bits")) != 0),
        "semi",
    )


def _assign_excerpts(matches: DataFrame, reach: int) -> DataFrame:
    """Count each ``position`` from the ``start`` of its excerpt. A gap that no item can span opens a new one."""
    in_order = Window.partitionBy("document").orderBy("position")
    goes_on = F.col("position") - F.lag("position").over(in_order) < reach
    return (
        matches.withColumn("start", F.when(goes_on, None).otherwise(F.col("position")))
        .withColumn("start", F.max("start").over(in_order))
        .withColumn("position", F.col("position") - F.col("start"))
    )


def _evaluate_alignments(
    matches: DataFrame, item_windows: DataFrame, min_tokens: int, min_share: float
) -> DataFrame:
    """A row for each way in which an ``excerpt`` lines up with a family, from its token ``first`` to ``last``."""
    templates = Lookup.of(item_windows.drop("wording").distinct(), ["hash"])
    wordings = Lookup.of(
        item_windows.select("wording", F.lit(True).alias("known")).distinct(),
        ["wording"],
    )
    aligned = templates.join(
        matches, spread_by="excerpt, position", how="inner"
    ).select("*", _wording_hash())

    places = F.sequence("position", F.col("position") + F.size("words") - 1)
    enough = F.least(F.lit(min_tokens), F.ceil(F.col("n_item_tokens") * min_share))
    return (
        wordings.join(aligned, spread_by="excerpt, position")
        .groupBy(
            "excerpt",
            "item_id",
            "n_item_tokens",
            (F.col("position") - F.col("item_position")).alias("shift"),
        )
        .agg(
            _collect_distinct_elements(places).alias("places"),
            F.size(_collect_distinct_elements(F.when(F.col("known"), places))).alias(
                "n_verbatim"
            ),
            _collect_distinct_elements(_slot_bindings()).alias("bindings"),
            F.bool_or(F.isnull("known")).alias("reparameterised"),
        )
        .withColumn("consistent", _bindings_are_consistent(F.col("bindings")))
        .select(
            "excerpt",
            "item_id",
            F.array_min("places").alias("first"),
            F.array_max("places").alias("last"),
            (F.size("places") / F.col("n_item_tokens")).alias("coverage"),
            "consistent",
            "reparameterised",
            (
                (F.col("n_verbatim") >= enough)
                | (F.col("consistent") & (F.size("places") >= enough))
            ).alias("leaked"),
        )
    )


def _best_per_span(passages: DataFrame) -> DataFrame:
    verdict = "struct(item_id, coverage, consistent, reparameterised, leaked)"
    order = "struct(NOT leaked, -coverage, NOT consistent, reparameterised, item_id)"
    return passages.groupBy("excerpt", "first", "last").agg(
        F.expr(f"min_by({verdict}, {order}) AS verdict")
    )


def _is_slot(word: Column) -> Column:
    return word.startswith("<")


def _template_token(word: Column) -> Column:
    """A plain word as it is, and a slot up to the end of its type."""
    return F.substring_index(word, ">", 1)


def _wording_hash() -> Column:
    """A hash of a family and a window's words. An outermost slot may run on into the text around a passage, so
    only its innermost part counts.
    """
    trimmed = F.regexp_replace(F.array_join("words", " "), r"^\S+(?=<)", "")
    return F.xxhash64(
        "item_id", F.regexp_replace(trimmed, r"( <[^< ]*+)\S*+$", "$1")
    ).alias("wording")


def _collect_distinct_elements(arrays: Column) -> Column:
    """An aggregate for the distinct elements of a passage's arrays, which the length of the item bounds."""
    return F.array_distinct(F.flatten(F.collect_set(arrays)))


def _slot_bindings() -> Column:
    """The role and the document's value, one space apart, of each slot of a window that cannot have run on."""

    def binding(word: Column, place: Column) -> Column:
        is_whole = place.between(1, F.size("words") - 2) | ~word.rlike(".<")
        return F.when(is_whole, F.concat(F.get("roles", place), F.lit(" "), word))

    return F.array_compact(F.transform("words", binding))


def _bindings_are_consistent(bindings: Column) -> Column:
    names = F.filter(bindings, lambda binding: binding.startswith(NAME))
    roles = F.array_distinct(
        F.transform(bindings, lambda binding: F.substring_index(binding, " ", 1))
    )
    new_names = F.array_distinct(
        F.transform(names, lambda binding: F.substring_index(binding, " ", -1))
    )
    return (F.size(roles) == F.size(bindings)) & (F.size(new_names) == F.size(names))
