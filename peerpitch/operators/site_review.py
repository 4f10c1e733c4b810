"""Reports on the published site: display text, link audits, schema upgrades and export diffs."""

import json
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame

from peerpitch.chart import Category, Metric
from peerpitch.functions import captions
from peerpitch.functions.numbers import is_finite
from peerpitch.functions.sql import aliased_columns, literal, map_lookup
from peerpitch.functions.text import map_text
from peerpitch.sources import published
from peerpitch.sources.published import MANIFEST_NAME, SCHEMA_VERSION


def build_report_lines(files: DataFrame) -> DataFrame:
    """Format each published metric as value text, a rounded percentile, an ordinal and a summary to read aloud."""
    return (
        published.metric_rows(published.read_profiles(files))
        .filter(f"{is_finite('value_per90')} AND {is_finite('percentile')}")
        .selectExpr(
            "*",
            f"try_cast({captions.round_half_up('percentile')} AS int) AS rounded_percentile",
        )
        .selectExpr(
            "*",
            f"{captions.ordinal('rounded_percentile')} AS ordinal",
            f"{captions.value_text('metric', 'value_per90')} AS value_text",
        )
        .selectExpr(
            "file_path",
            "metric_no",
            "metric",
            "rounded_percentile",
            "ordinal",
            "value_text",
            "concat(label, ', ', category, ', ', value_text, ', ', ordinal, ' percentile') AS summary",
        )
    )


def audit_links(files: DataFrame) -> DataFrame:
    """Report the status of each manifest entry's file, plus any orphaned profiles in a manifest's folder."""
    manifests = published.read_manifests(files).select("manifest_path", "players")
    entries = published.manifest_entries(manifests).selectExpr(
        "manifest_path",
        "entry_no",
        "name",
        f"{published.profile_path('manifest_path', 'slug')} AS file_path",
    )
    profiles = published.read_profiles(files).selectExpr(
        "file_path", "readable", "profile_player.name AS player"
    )
    return (
        entries.join(profiles, "file_path", "full")
        .selectExpr(
            f"coalesce(manifest_path, concat({published.folder_of('file_path')}, '{MANIFEST_NAME}')) AS manifest_path",
            "entry_no",
            "file_path",
            "name",
            """CASE WHEN entry_no IS NULL THEN 'orphan' WHEN readable IS NULL THEN 'missing'
                WHEN NOT readable THEN 'unreadable' WHEN name <=> player THEN 'ok' ELSE 'other_name' END AS status""",
        )
        .join(manifests.select("manifest_path"), "manifest_path", "left_semi")
    )


def _category_keys_by_label(categories: Sequence[Category]) -> dict[str, str]:
    """Map category labels to keys, using the first category when labels are duplicated."""
    return {category.label: category.key for category in reversed(categories)}


def plan_upgrades(
    files: DataFrame, categories: Sequence[Category], generated_at: str
) -> DataFrame:
    """Determine the target path and upgrade status of each readable profile with an older schema version.

    ``status`` is ``rejected`` if a metric's category label is no longer known, ``superseded`` if the new path exists,
    and otherwise ``upgraded``; only then is the old ``body`` kept. ``generated_at`` fills in missing timestamps.
    """
    category_keys = f"transform(profile_metrics, item -> {map_lookup('item.category', _category_keys_by_label(categories))})"
    existing_paths = files.selectExpr("file_path AS new_path", "true AS taken")
    return (
        published.read_profiles(files)
        .filter(f"readable AND profile_version BETWEEN 1 AND {SCHEMA_VERSION - 1}")
        .selectExpr(
            "file_path",
            "profile_version AS from_version",
            f"concat('v{SCHEMA_VERSION}/', substr(file_path, instr(file_path, '/') + 1)) AS new_path",
            f"coalesce(profile_stamp, {literal(generated_at)}) AS generated_at",
            f"{category_keys} AS category_keys",
            "profile_metrics.percentile AS percentiles",
            "body",
        )
        .join(existing_paths, "new_path", "left")
        .selectExpr(
            "*",
            """CASE WHEN exists(category_keys, found -> found IS NULL) THEN 'rejected'
                WHEN taken THEN 'superseded' ELSE 'upgraded' END AS status""",
        )
        .selectExpr(
            "file_path",
            "from_version",
            "new_path",
            "status",
            "generated_at",
            "category_keys",
            "percentiles",
            "if(status = 'upgraded', body, NULL) AS body",
        )
    )


def build_upgraded_documents(
    plans: DataFrame, categories: Sequence[Category], generated_at: str
) -> DataFrame:
    """Build the ``file_path`` and ``document`` to write for :func:`plan_upgrades`, using each profile's latest version.

    Documents are edited rather than rebuilt from a schema, which preserves unknown fields and all numeric values.
    """
    keys_by_label = _category_keys_by_label(categories)
    category_dicts = [asdict(category) for category in categories]

    def upgrade_metric(old: dict) -> dict:
        new = {}
        for name, value in old.items():
            new.setdefault(name, value)
            if name == "category":
                new["category_key"] = keys_by_label[value]
        new.setdefault("higher_is_better", True)
        return new

    def upgrade_document(body: str) -> str:
        old = json.loads(body, parse_constant=lambda _: None)
        new = {"schema_version": None, "generated_at": None, "data_source": None, **old}
        metrics = [upgrade_metric(metric) for metric in new.pop("metrics")]
        timestamp = generated_at if new["generated_at"] is None else new["generated_at"]
        new.update(
            schema_version=SCHEMA_VERSION,
            generated_at=timestamp,
            categories=category_dicts,
            metrics=metrics,
        )
        return json.dumps(new)

    return (
        plans.filter("status = 'upgraded'")
        .groupBy("new_path")
        .agg(*aliased_columns(body="max_by(body, struct(from_version, file_path))"))
        .select(
            *aliased_columns(file_path="new_path"),
            map_text(upgrade_document, "body").alias("document"),
        )
    )


def diff_export(
    profiles: DataFrame, files: DataFrame, metrics: Sequence[Metric]
) -> DataFrame:
    """Compare the ``profiles`` that an export would write with those of the current schema version in ``files``.

    ``max_shift`` is the largest absolute change in any percentile of a refreshed profile.
    """
    old_profiles = published.read_profiles(
        files.filter(f"startswith(file_path, 'v{SCHEMA_VERSION}/')")
    ).selectExpr(
        "file_path",
        "readable",
        "profile_player.name AS old_player",
        "profile_player.minutes AS old_minutes",
        "transform(profile_metrics, m -> struct(m.metric AS metric, m.percentile AS percentile)) AS old_metrics",
    )
    metric_index = map_lookup(
        "item.metric", {metric.name: index for index, metric in enumerate(metrics)}
    )
    max_shift = f"round(array_max(transform(old_metrics, item -> abs(get(percentiles, {metric_index}) - item.percentile))), 6)"
    return (
        profiles.selectExpr(
            "file_path", "player_id", "player", "minutes", "percentiles"
        )
        .join(old_profiles, "file_path", "full")
        .selectExpr(
            "*",
            """CASE WHEN player_id IS NULL THEN 'stale' WHEN readable IS NULL THEN 'new'
                WHEN NOT readable THEN 'unreadable' WHEN player <=> old_player THEN 'refreshed'
                ELSE 'other_name' END AS status""",
        )
        .selectExpr(
            "file_path",
            "player_id",
            "status",
            "if(status = 'refreshed', old_minutes, NULL) AS old_minutes",
            "if(status = 'refreshed', minutes, NULL) AS new_minutes",
            f"if(status = 'refreshed', {max_shift}, NULL) AS max_shift",
        )
    )
