from collections import Counter

from metricframes.llm import drop_boilerplate_lines, host_of, jobs
from metricframes.llm.line_dedup import WITHOUT_BOILERPLATE_SQL
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpora import documents, edge_case_documents, edge_case_rows


def collect_texts(df) -> list[str]:
    return [row.text for row in df.orderBy("doc_id").collect()]


def test_job_matches_reference_sql(spark, medium_dir):
    result = jobs.line_dedup(spark, medium_dir).toArrow()
    assert_same_rows(result, run_sql(WITHOUT_BOILERPLATE_SQL, medium_dir))
    assert sum(result["n_lines_dropped"].to_pylist()) > 100


def test_line_frequency_threshold_applies_per_site(spark):
    small_site = ["menu\nfirst\n\n  menu\r", "menu", "third\n"]
    large_site = ["menu\nfourth", "menu", "same\nsame\nsame", None]
    docs = documents(spark, small_site + large_site, sources=[None] * 3 + ["large"] * 4)
    result = drop_boilerplate_lines(docs, max_ratio=0.5, min_pages=2)
    assert collect_texts(result) == ["first\n", "", "third\n", *large_site]
    assert [row.n_lines_dropped for row in result.orderBy("doc_id").take(3)] == [
        2,
        1,
        0,
    ]


def test_groups_pages_by_url_host(spark):
    urls = [
        "https://A.example/1",
        "http://a.example:80/2?x",
        "https://b.example/",
        "not a url",
    ]
    docs = documents(spark, [f"footer\n{n}" for n in range(4)], sources=urls)
    result = drop_boilerplate_lines(docs, host_of("source"), min_pages=2)
    assert collect_texts(result) == ["0", "1", "footer\n2", "footer\n3"]


def test_drops_all_shared_lines_from_large_pages(spark):
    page = "\n".join(f"line {n}" for n in range(50_000))
    docs = documents(spark, [f"{page}\nown {n}" for n in range(3)])
    assert collect_texts(drop_boilerplate_lines(docs)) == ["own 0", "own 1", "own 2"]


def test_preserves_edge_case_rows_and_extra_columns(spark):
    docs = edge_case_documents(spark)
    result = drop_boilerplate_lines(docs)
    rows = result.collect()
    assert result.columns == docs.columns
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(edge_case_rows())
    assert {(row.lines, row.page, row.n_lines_dropped) for row in rows} == {
        ("extra", "extra", 0)
    }


def test_empty_input_returns_no_rows(spark):
    assert drop_boilerplate_lines(documents(spark, [])).collect() == []


def test_plan_has_no_python_udfs_or_nested_loop_joins(spark, small_dir, capsys):
    jobs.line_dedup(spark, small_dir).explain()
    plan = capsys.readouterr().out
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas", "NestedLoop")
    )
