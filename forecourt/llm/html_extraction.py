"""Extract the main text of web pages using per-host voting on content paths.

Scoring a page in isolation is unreliable: a long thread or teaser list can outscore a short article.
Pages from the same host share a layout, so each page votes for the tag-class path of its best
container, votes are aggregated per host, and each page is parsed again using its host's selected
paths. Votes are pre-aggregated before the shuffle and the selected paths are broadcast when small
enough, so a large host's pages are never shuffled into a single task.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.html_page import Page
from forecourt.llm.support.documents import restore_rows
from forecourt.operators.joins import skew_join
from forecourt.storage.scratch import Workspace

# Broadcast the content paths up to this total size; above it, fall back to a shuffle join.
MAX_BROADCAST_BYTES = 32 << 20
_BYTES_PER_HOST = 100

_HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?([^/?#:\s]*)"
_EXTRACTED = pa.struct({"text": pa.string(), "path": pa.string()})


def extract_main_text(
    pages_df: DataFrame, paths_df: DataFrame | None = None
) -> DataFrame:
    """Extract each page's (``url``, ``html``) article, removing surrounding and inline boilerplate.

    Character references are decoded, whitespace within a block collapses to one space, and blocks
    are joined with newlines; ``<br>`` ends a block. ``paths_df`` is the output of
    :func:`select_content_paths`, computed from ``pages_df`` by default. A page that has no host, or
    matches none of its host's paths, falls back to its own best path.

    Returns ``pages_df`` with ``text`` and the ``path`` it was extracted from, replacing any input
    columns with those names. Null or textless HTML yields empty text, and malformed markup is
    parsed on a best-effort basis. Duplicate rows each cast a vote and get identical results. Empty
    input produces empty output.
    """
    paths_df = (
        select_content_paths(pages_df) if paths_df is None else paths_df
    ).select("host", "paths")
    row_bytes = F.octet_length(F.concat_ws("", "host", "paths")) + _BYTES_PER_HOST
    if (paths_df.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES:
        paths_df = F.broadcast(paths_df)

    @F.arrow_udf("text string, path string")
    def extract(html: pa.Array, paths: pa.Array) -> pa.Array:
        pairs = zip(html, paths.to_pylist(), strict=True)
        return pa.array(
            (_read(page).text_under(host_paths or ()) for page, host_paths in pairs),
            _EXTRACTED,
        )

    keyed_df = pages_df.select(
        _extract_host().alias("host"), F.struct("*").alias("row")
    )
    extracted_df = skew_join(keyed_df, paths_df, "host", how="left").withColumn(
        "main", extract(F.col("row.html").cast("binary"), "paths")
    )
    return restore_rows(extracted_df, text=F.col("main.text"), path=F.col("main.path"))


def select_content_paths(
    pages_df: DataFrame, min_votes: int = 2, min_share: float = 0.2
) -> DataFrame:
    """Return each ``host``'s ``paths`` with at least ``min_votes`` and ``min_share`` of its votes.

    A host with several layouts can have several paths, sorted by descending vote count, then by path.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be above 0 and at most 1")

    @F.arrow_udf("string")
    def find_best_path(html: pa.Array) -> pa.Array:
        containers = (_read(page).best_container() for page in html)
        return pa.array(
            (container and container.path for container in containers), pa.string()
        )

    keyed_df = pages_df.select(
        _extract_host().alias("host"), F.col("html").cast("binary").alias("html")
    )
    votes_df = keyed_df.filter("host != ''").select(
        "host", find_best_path("html").alias("path")
    )
    with Workspace(pages_df.sparkSession) as workspace:
        vote_counts_df = workspace.store(
            votes_df.groupBy("host", "path").count()
        ).filter("path IS NOT NULL")
        host_totals_df = vote_counts_df.groupBy("host").agg(
            F.sum("count").alias("turnout")
        )
        ranked_paths = F.sort_array(F.collect_list(F.struct(-F.col("count"), "path")))
        return workspace.keep(
            skew_join(vote_counts_df, host_totals_df, "host")
            .filter(
                F.col("count")
                >= F.greatest(F.lit(min_votes), min_share * F.col("turnout"))
            )
            .groupBy("host")
            .agg(ranked_paths["path"].alias("paths"))
        )


def _extract_host() -> Column:
    return F.coalesce(F.lower(F.regexp_extract("url", _HOST, 1)), F.lit(""))


def _read(html: pa.BinaryScalar) -> Page:
    return Page((html.as_py() or b"").decode(errors="replace"))
