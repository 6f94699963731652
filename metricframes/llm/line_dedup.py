"""Boilerplate removal: drop lines that appear on too large a fraction of a site's pages.

Uses only built-in DataFrame functions. Counting shuffles hashes rather than lines and uses
map-side aggregation, so neither a huge site nor a line on every page causes task skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricframes.llm.sharing import join_sparse
from metricframes.operators.skew import join_skewed
from metricframes.sources.folders import write_scratch_table

MAX_RATIO = 0.01
MIN_PAGES = 3

# Equivalent DuckDB query, using source as the site and the default parameters.
WITHOUT_BOILERPLATE_SQL = f"""
with lines as (
    select *, trim(line, E' \\t\\r') as content
    from (select doc_id, source,
                 unnest(string_split(text, chr(10))) as line,
                 generate_subscripts(string_split(text, chr(10)), 1) as position
          from documents)),
sites as (select source, count(*) as site_pages from documents group by source),
boilerplate as (
    select lines.source, content
    from lines join sites on lines.source is not distinct from sites.source
    where content <> ''
    group by lines.source, content, site_pages
    having count(distinct doc_id) >= {MIN_PAGES}
       and count(distinct doc_id) / site_pages > {MAX_RATIO}),
cleaned as (
    select doc_id,
           coalesce(string_agg(line, chr(10) order by position) filter (b.content is null), '')
               as text,
           count(b.content) as n_lines_dropped
    from lines
    left join boilerplate b
        on lines.source is not distinct from b.source and lines.content = b.content
    group by doc_id)
select doc_id, source, cleaned.text, coalesce(n_lines_dropped, 0)::int as n_lines_dropped
from documents left join cleaned using (doc_id)
"""


def host_of(url: Column | str) -> Column:
    """Return the lower-case host of a URL, or null if it has none."""
    return F.lower(F.try_parse_url(url, F.lit("HOST")))


def drop_boilerplate_lines(
    docs: DataFrame,
    host: Column | str = "source",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Remove boilerplate lines from ``text`` and add ``n_lines_dropped``, keeping every row.

    A line is boilerplate for a host if the fraction of the host's pages containing it is strictly
    greater than ``max_ratio``. It must also appear on at least ``min_pages`` pages, so that small
    sites don't lose all their content. Lines are split on line feeds and compared after trimming
    spaces, tabs and carriage returns. Blank lines are kept.

    Each row counts as one page, including duplicates. Rows with a null host form one site. Null
    text stays null, and a page containing only boilerplate becomes empty. Other columns pass
    through, except that an existing ``n_lines_dropped`` is replaced.
    """
    pages = docs.select(
        F.struct("*").alias("row"),
        F.struct("doc_id", F.xxhash64(host, "text").alias("content")).alias("page"),
        F.xxhash64(host).alias("site"),
        F.split("text", "\n").alias("lines"),
    )
    hashed = pages.select(
        "page", "site", F.transform("lines", _line_hash).alias("lines")
    )
    occurrences = hashed.select(
        "page", "site", F.posexplode_outer("lines").alias("at", "line")
    )
    drop_positions = (
        join_skewed(
            occurrences,
            _find_boilerplate_lines(hashed, max_ratio, min_pages),
            ["site", "line"],
        )
        .groupBy("page")
        .agg(F.collect_set("at").alias("dropped"))
    )
    cleaned_text_sql = """array_join(transform(
        array_except(sequence(0, size(lines) - 1), dropped), i -> lines[i]), '\\n')"""
    return (
        join_sparse(
            pages.select("row", "page"),
            write_scratch_table(drop_positions),
            "page",
            "left",
        )
        .withColumn("lines", F.when(F.isnotnull("dropped"), F.split("row.text", "\n")))
        .select(
            F.col("row")
            .withField(
                "text", F.expr(f"if(dropped is null, row.text, {cleaned_text_sql})")
            )
            .withField("n_lines_dropped", F.coalesce(F.array_size("dropped"), F.lit(0)))
            .alias("row")
        )
        .select("row.*")
    )


def _line_hash(line: Column) -> Column:
    trimmed = F.btrim(line, F.lit(" \t\r"))
    return F.when(trimmed != "", F.xxhash64(trimmed))


def _find_boilerplate_lines(
    hashed: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    frequent_lines = (
        hashed.select("site", F.explode_outer(F.array_distinct("lines")).alias("line"))
        .where("line is not null")
        .groupBy("site", "line")
        .agg(F.count("*").alias("line_pages"))
        .where(F.col("line_pages") >= min_pages)
    )
    site_totals = hashed.groupBy("site").agg(F.count("*").alias("site_pages"))
    return (
        join_skewed(frequent_lines, site_totals, ["site"])
        .where(F.col("line_pages") / F.col("site_pages") > max_ratio)
        .select("site", "line")
    )
