"""Profile chart definitions: metrics, metric categories and the position groups used for peer comparison."""

from dataclasses import dataclass

from peerpitch.errors import ChartError
from peerpitch.metrics import RATES

# Default position group and minutes threshold for the published peer pool.
DEFAULT_GROUP = "Forward"
MIN_MINUTES = 900


@dataclass(frozen=True)
class Category:
    key: str
    label: str
    color: str


@dataclass(frozen=True)
class Metric:
    """One slice of the chart. ``name`` is a rate column of the player-season table; higher is always better."""

    name: str
    order: int
    label: str
    category_key: str

    def __post_init__(self) -> None:
        if self.name not in RATES:
            raise ChartError(f"metric {self.name!r} is not one of {', '.join(RATES)}")


@dataclass(frozen=True)
class Chart:
    """Metrics and categories in display order. A metric with an unknown category is rejected on construction."""

    metrics: tuple[Metric, ...]
    categories: tuple[Category, ...]

    def __post_init__(self) -> None:
        category_keys = {category.key for category in self.categories}
        invalid_metrics = [
            f"{metric.name} ({metric.category_key})"
            for metric in self.metrics
            if metric.category_key not in category_keys
        ]
        if invalid_metrics:
            raise ChartError(
                f"metrics with an unknown category: {', '.join(invalid_metrics)}"
            )


# Default chart and position groups, used when the input folder has no tables that override them.
STANDARD_CATEGORIES = (
    Category("attacking", "Attacking", "#FF4D5E"),
    Category("possession_progression", "Possession / Progression", "#22D3A6"),
    Category("defending", "Defending", "#4C9AFF"),
)
STANDARD_METRICS = (
    Metric("np_goals_per90", 1, "NP goals", "attacking"),
    Metric("npxg_per90", 2, "npxG", "attacking"),
    Metric("shots_per90", 3, "Shots", "attacking"),
    Metric("assists_per90", 4, "Assists", "attacking"),
    Metric("key_passes_per90", 5, "Key passes", "attacking"),
    Metric("pass_completion_pct", 6, "Pass %", "possession_progression"),
    Metric("progressive_passes_per90", 7, "Prog. passes", "possession_progression"),
    Metric("progressive_carries_per90", 8, "Prog. carries", "possession_progression"),
    Metric("successful_dribbles_per90", 9, "Succ. dribbles", "possession_progression"),
    Metric("tackles_won_per90", 10, "Tackles won", "defending"),
    Metric("interceptions_per90", 11, "Interceptions", "defending"),
    Metric("blocks_per90", 12, "Blocks", "defending"),
)
STANDARD_POSITIONS = {
    "Forward": (
        "Center Forward",
        "Left Center Forward",
        "Right Center Forward",
        "Left Wing",
        "Right Wing",
    ),
    "Midfielder": (
        "Center Attacking Midfield",
        "Left Midfield",
        "Right Midfield",
        "Left Center Midfield",
        "Right Center Midfield",
        "Center Defensive Midfield",
        "Left Defensive Midfield",
        "Right Defensive Midfield",
    ),
    "Defender": ("Left Back", "Right Back", "Left Center Back", "Right Center Back"),
    "Goalkeeper": ("Goalkeeper",),
}
