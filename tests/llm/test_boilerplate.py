"""Tests for boilerplate removal based on the fraction of a host's pages that contain each line."""

import re
from collections import Counter

from peerpitch.llm import queries, queries_sql
from peerpitch.llm.boilerplate import drop_boilerplate, url_host
from tests.comparing import assert_same_rows
from tests.llm.corpus import table, with_conflicting_columns
from tests.test_plans import get_physical_plan

PAGES_SCHEMA = "doc_id bigint, source string, text string"


def test_sample_matches_reference_sql(corpus):
    rows = corpus.rows(queries.deduplicated_lines)
    assert_same_rows(
        rows, [row.values() for row in corpus.query(queries_sql.DEDUPLICATED_LINES_SQL)]
    )
    assert (
        0
        < sum(row.n_dropped_lines for row in rows)
        < sum(row.n_lines for row in rows) / 10
    )


def test_sample_matches_python_reference(corpus):
    pages = [
        (doc["doc_id"], doc["source"], doc["text"].encode().split(b"\n"))
        for doc in corpus.table("documents")
    ]
    pages_per_host = Counter(host for _, host, _ in pages)
    doc_freq = Counter(
        (host, line)
        for _, host, lines in pages
        for line in {line.strip() for line in lines} - {b""}
    )
    boilerplate = {
        key
        for key, count in doc_freq.items()
        if count >= 3 and count / pages_per_host[key[0]] > 0.02
    }
    expected = []
    for doc_id, host, lines in pages:
        kept_lines = [line for line in lines if (host, line.strip()) not in boilerplate]
        expected.append(
            (
                doc_id,
                host,
                b"\n".join(kept_lines).decode(),
                len(lines),
                len(lines) - len(kept_lines),
            )
        )
    assert_same_rows(corpus.rows(queries.deduplicated_lines), expected)


def test_skewed_host_is_spread_across_partitions_without_broadcast(cramped_spark):
    host_expr = "if(id < 6000, NULL, string(id % 99)) AS source"
    pages_df = cramped_spark.range(9000).selectExpr("id", host_expr, "'Menu' AS text")
    rows = (
        drop_boilerplate(pages_df)
        .selectExpr("spark_partition_id() AS task", "n_dropped_lines")
        .collect()
    )
    assert sum(row.n_dropped_lines for row in rows) == len(rows) == 9000
    assert max(Counter(row.task for row in rows).values()) < 4500


def test_line_frequency_is_computed_per_host(cramped_spark):
    pages = [
        (1, "shop", "Menu\none\n\nhalf"),
        (2, "shop", "two\n  Menu\r\n\nhalf"),
        (3, "shop", "Menu\nMenu"),
        (4, "shop", "echo\necho\necho\n"),
        *((5 + i, "blog", "Menu" if i < 3 else f"post {i}") for i in range(7)),
    ]
    cleaned_df = drop_boilerplate(
        table(cramped_spark, pages, PAGES_SCHEMA), ratio=0.5, min_pages=2
    )
    rows_by_id = {row.doc_id: row[2:] for row in cleaned_df.collect()}
    assert [rows_by_id[doc_id] for doc_id in range(1, 6)] == [
        ("one\n\nhalf", 4, 1),
        ("two\n\nhalf", 4, 1),
        ("", 2, 2),
        ("echo\necho\necho\n", 4, 0),
        ("Menu", 1, 0),
    ]
    assert not re.search(
        "Python|Arrow|Pandas|Window|Generate", get_physical_plan(cleaned_df)
    )


def test_count_copies_once_keeps_duplicate_page_content_and_drops_boilerplate(
    cramped_spark,
):
    duplicates = [(i, "news", "Menu\nstory" + "\n" * (i % 5)) for i in range(30)]
    others = [(30 + i, "news", f"Menu\npost {i}\nFooter") for i in range(3)]
    pages_df = table(
        cramped_spark,
        [*duplicates, *others, (40, "news", None), (41, None, "")],
        PAGES_SCHEMA,
    )
    actual = dict(
        drop_boilerplate(pages_df, ratio=0.5, count_copies_once=True)
        .select("doc_id", "text")
        .collect()
    )
    expected = {
        doc_id: text.removeprefix("Menu\n").removesuffix("\nFooter")
        for doc_id, _, text in duplicates + others
    }
    assert actual == expected | {40: None, 41: ""}


def test_handles_edge_cases(spark):
    long_text = "\n".join(f"line {i}" for i in range(30_000))
    pages = [
        (None, None, "same\na"),
        (1, "", "same\nb"),
        (1, "", "same\nb"),
        (2, None, None),
        (3, None, ""),
    ]
    pages += [(doc_id, "long", f"{long_text}\nown {doc_id}") for doc_id in (7, 8, 9)]
    input_df = with_conflicting_columns(table(spark, pages, PAGES_SCHEMA))
    cleaned_df = drop_boilerplate(input_df)
    assert cleaned_df.columns == [*input_df.columns, "n_dropped_lines"]
    expected = [(None, "a", 2), (1, "b", 2), (1, "b", 2), (2, None, 0), (3, "", 1)]
    expected += [(doc_id, f"own {doc_id}", 30_001) for doc_id in (7, 8, 9)]
    assert_same_rows(
        cleaned_df.where("host = 'extra'")
        .select("doc_id", "text", "n_lines")
        .collect(),
        expected,
    )
    assert drop_boilerplate(table(spark, [], PAGES_SCHEMA)).collect() == []


def test_extracts_host_from_url(spark):
    urls = [
        "http://A.example/1",
        "https://a.example/2?x=1",
        "http://a.example",
        "http://b.example/",
        "not a url",
    ]
    pages_df = table(spark, [(url, "Menu") for url in urls], "url string, text string")
    text_by_url = {
        row.url: row.text
        for row in drop_boilerplate(pages_df, url_host("url")).collect()
    }
    assert [text_by_url[url] for url in urls] == ["", "", "", "Menu", "Menu"]
