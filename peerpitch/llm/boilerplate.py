"""Line deduplication by per-host frequency, using only built-in DataFrame functions.

A line is boilerplate on a host if it appears on too large a fraction of that host's pages. The same line may be content
on another host. Lines are compared by a 64-bit hash after trimming surrounding whitespace.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerpitch import settings
from peerpitch.functions.sql import aliased_columns, literal
from peerpitch.llm.frames import HotKeys
from peerpitch.staging import lookup_with_metrics, spill

BOILERPLATE_RATIO = 0.02
MIN_PAGES = 3

_BLANK_LINE_HASH = "xxhash64('')"


def _key(line: str) -> str:
    return f"xxhash64(btrim({line}, ' \\t\\r\\u000B\\u000C'))"


def _host_column(host: str | Column) -> Column:
    return F.coalesce(
        (F.col(host) if isinstance(host, str) else host).cast("string"), F.lit("")
    ).alias("host")


def _join_by_host(
    df: DataFrame, host_lookup: DataFrame, salt_expr: str, how: str
) -> DataFrame:
    """Join on ``host``, broadcasting the lookup table if it fits the size limit and salting skewed hosts otherwise."""
    host_lookup, lookup_metrics = lookup_with_metrics(host_lookup)
    if lookup_metrics["n_bytes"] <= settings.BROADCAST_BYTES.of(df.sparkSession):
        return df.join(host_lookup, "host", how)
    return HotKeys.of(df, ["host"]).join(df, host_lookup, salt_expr, how)


def url_host(url: str | Column) -> Column:
    """Return the lowercase host of a URL, or null if it has none."""
    return F.lower(F.try_parse_url(url, F.lit("HOST")))


def find_boilerplate_lines(
    pages: DataFrame,
    host: str | Column = "source",
    ratio: float = BOILERPLATE_RATIO,
    min_pages: int = MIN_PAGES,
    count_copies_once: bool = False,
) -> DataFrame:
    """Return each ``host`` and ``line_key`` found on more than ``ratio`` of the host's pages and at least ``min_pages``.

    ``n_pages`` counts the pages containing the line and ``host_pages`` all of the host's pages. Both are pre-aggregated
    before the shuffle. With ``count_copies_once``, a host's pages with the same set of lines count as one page in both.
    """
    line_keys_expr = (
        f"array_distinct(transform(split(string(text), '\\n'), line -> {_key('line')}))"
    )
    pages = pages.select(_host_column(host), F.expr(line_keys_expr).alias("line_keys"))
    if count_copies_once:
        line_set_expr = (
            f"sort_array(array_remove(line_keys, {_BLANK_LINE_HASH})) AS line_keys"
        )
        pages = spill(pages.selectExpr("host", line_set_expr).distinct())
    host_counts = (
        pages.groupBy("host")
        .agg(*aliased_columns(host_pages="count(1)"))
        .filter(f"host_pages >= {min_pages}")
    )
    # With a plain explode, Spark would add a filter for empty arrays that hashes every line a second time.
    line_counts = (
        pages.selectExpr("host", "explode_outer(line_keys) AS line_key")
        .filter(f"line_key != {_BLANK_LINE_HASH}")
        .groupBy("host", "line_key")
        .agg(*aliased_columns(n_pages="count(1)"))
        .filter(f"n_pages >= {min_pages}")
    )
    return _join_by_host(line_counts, host_counts, "line_key", "inner").filter(
        f"n_pages / host_pages > {literal(float(ratio))}"
    )


def drop_boilerplate(
    pages: DataFrame,
    host: str | Column = "source",
    ratio: float = BOILERPLATE_RATIO,
    min_pages: int = MIN_PAGES,
    count_copies_once: bool = False,
) -> DataFrame:
    """Remove the host's boilerplate lines from each page's ``text``, and add ``n_lines`` and ``n_dropped_lines``.

    Each row is one page, and all rows are returned, including duplicates. A page with every line removed has empty
    text, null text stays null with zero lines, and blank lines are always kept. Pages without a host are grouped as one
    host. A line whose frequency equals ``ratio`` is not boilerplate. A page that is duplicated often enough is treated
    entirely as boilerplate unless ``count_copies_once`` is set, so set it for pages that are not yet deduplicated.

    Regardless of its size, a host has fewer boilerplate lines than its mean lines per page divided by ``ratio``. Their
    hashes are therefore joined as one sorted array per host and binary-searched, which avoids exploding and regrouping
    the pages.
    """
    if not 0 < ratio <= 1:
        raise ValueError("ratio must be above 0 and at most 1")
    boilerplate_by_host = (
        find_boilerplate_lines(pages, host, ratio, min_pages, count_copies_once)
        .groupBy("host")
        .agg(*aliased_columns(banned="sort_array(collect_list(line_key))"))
        .selectExpr(
            "*",
            "transform(sequence(int(log2(size(banned))), 0), power -> shiftleft(1, power)) AS strides",
        )
    )
    binary_search_expr = "banned[aggregate(strides, 0, (at, stride) -> if(get(banned, at + stride) <= line.key, at + stride, at))]"
    hashed_lines_expr = (
        f"transform(lines, text -> struct(text AS text, {_key('text')} AS key))"
    )
    content_lines_expr = (
        f"filter({hashed_lines_expr}, line -> line.key != {binary_search_expr}).text"
    )
    output_exprs = {
        "text": "array_join(kept, '\\n')",
        "n_lines": "coalesce(array_size(lines), 0)",
        "n_dropped_lines": "coalesce(array_size(lines) - array_size(kept), 0)",
    }
    page = F.col("page")
    for name, sql in output_exprs.items():
        page = page.withField(name, F.expr(sql))
    split_pages = pages.select(
        F.struct("*").alias("page"),
        _host_column(host),
        F.expr("split(string(text), '\\n') AS lines"),
    )
    return (
        _join_by_host(split_pages, boilerplate_by_host, "string(page)", "left")
        .selectExpr(
            "page", "lines", f"if(banned IS NULL, lines, {content_lines_expr}) AS kept"
        )
        .select(page.alias("page"))
        .select("page.*")
    )
