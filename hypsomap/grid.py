"""Geometry shared by all jobs: one-degree cells, the world pixel grid and the map layers."""

from dataclasses import dataclass

# Supported input raster sizes, in samples per edge.
RASTER_SIDES = (121, 1201)

# No-data sentinels: VOID is a sample without a measurement; ABSENT is a position not covered by any input cell.
VOID = -32768
ABSENT = VOID - 1

# Higher values are treated as measurement errors.
MAX_ALTITUDE = 8000

LAYERS = ("cell", "mosaic", "mercator")
CELL_LEVEL = 1
MOSAIC_LEVELS = (0, 1, 2, 3)
MERCATOR_LEVELS = tuple(range(10))

TILE_ROW = ("z", "tile_y")
TILE_POSITION = (*TILE_ROW, "tile_x")
TILE_KEY = ("layer", *TILE_POSITION)


def require_choice(name: str, value: str, *choices: str) -> None:
    if value not in choices:
        raise ValueError(f"{name} must be one of {', '.join(choices)}; got {value!r}")


@dataclass(frozen=True)
class Grid:
    """Layout of cells of ``side`` x ``side`` samples in a single world image.

    The ``north_up`` layout drops each cell's south and east edges, which its neighbours duplicate, so
    every world pixel belongs to exactly one cell. The ``stacked`` layout of legacy tile stores keeps
    the duplicate edges and stacks latitude bands top to bottom, starting at the south pole.
    """

    side: int = 121
    tile_size: int = 256
    layout: str = "north_up"

    def __post_init__(self) -> None:
        require_choice("layout", self.layout, "north_up", "stacked")
        if self.side < 2 or self.tile_size < 1:
            raise ValueError("side must be at least 2 and tile_size at least 1")

    @property
    def step(self) -> int:
        """World pixels per degree."""
        return self.side - 1 if self.layout == "north_up" else self.side

    @property
    def height(self) -> int:
        return 180 * self.step

    @property
    def width(self) -> int:
        return 360 * self.step

    def origin(self, lat: int, lon: int) -> tuple[int, int]:
        """Return the world pixel (y, x) of the first sample of the cell with the given south-west corner."""
        lat_band = 89 - lat if self.layout == "north_up" else lat + 90
        return lat_band * self.step, (lon + 180) * self.step
