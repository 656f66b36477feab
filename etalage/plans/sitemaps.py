"""Run a sitemap over stored pages, with one parse per page and one join per followed link."""

import re
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    lit,
    posexplode,
    posexplode_outer,
    regexp_substr,
    size,
    when,
)

from etalage.functions.urls import resolve_url
from etalage.markup.fields import Attribute, Each, Field, First, Record, Text, extract
from etalage.markup.sitemap import ATTRIBUTE, ELEMENT, LINK, Sitemap, Step
from etalage.operators.columns import create_local_dataframe
from etalage.operators.fetches import join_parsed_pages
from etalage.operators.frontier import build_page_frontier
from etalage.sources.exports import write_named_exports
from etalage.workspace import materialize


def expand_start_urls(spark: SparkSession, sitemap: Sitemap) -> DataFrame:
    """Expand the sitemap's start URLs, including page ranges, into one ``url`` row per page."""
    templates = create_local_dataframe(
        spark,
        [{"url_template": url} for url in sitemap.start_urls],
        "url_template string",
    )
    has_range = col("url_template").rlike(r"\[\d+-\d+\]")
    expanded = build_page_frontier(
        templates.filter(has_range).withColumn("nb_pages", lit(1))
    )
    return expanded.select("url").union(templates.filter(~has_range))


def run_sitemap(
    sitemap: Sitemap,
    start_urls: DataFrame,
    pages: DataFrame,
    linked_pages: DataFrame | None = None,
) -> DataFrame:
    """Extract one raw record per row of ``start_urls`` and repeated element on the current page at its ``url``.

    ``pages`` is a table of fetches, as is ``linked_pages`` if link targets are stored separately. Each record has
    the columns of ``start_urls``, its position ``pos`` (``pos_2`` and so on for nested repeats), and a column per
    selector that extracts a value, null where nothing matches. Start pages that aren't stored are skipped.
    """
    if conflicting_ids := set(sitemap.columns) & {*start_urls.columns, "pos"}:
        raise ValueError(
            f"the selector ids {sorted(conflicting_ids)} are needed for other columns"
        )
    linked_pages = pages if linked_pages is None else linked_pages
    branches = [
        _BranchPlanner(root, linked_pages).records(start_urls, pages)
        for root in sitemap.root.branches()
    ]
    records = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), branches
    )
    metadata_columns = [name for name in records.columns if name not in sitemap.columns]
    return records.select(
        *[
            "`" + name.replace("`", "``") + "`"
            for name in (*metadata_columns, *sitemap.columns)
        ]
    )


def publish_by_target(records: DataFrame, output_dir: str, file_format: str) -> None:
    """Write each target's records, in page order, as the raw export 'sitemap_<target_id>' in ``output_dir``."""
    position_columns = [
        name for name in records.columns if re.fullmatch("pos(_[0-9]+)?", name)
    ]
    export_df = records.select(
        concat(lit("sitemap_"), "target_id").alias("_export"), "*"
    ).drop("target_id")
    write_named_exports(export_df, ["page", *position_columns], output_dir, file_format)


class _BranchPlanner:
    """Builds the DataFrame plan for one sitemap branch. Ids may be any text, so steps use temporary column names."""

    def __init__(self, root: Step, linked_pages: DataFrame):
        steps = root.descendants()
        repeating = [step for step in steps if step.repeats]
        self._root = root
        self._linked_pages = linked_pages
        self._names = {step: f"_step_{index}" for index, step in enumerate(steps)}
        self._positions = {
            step: f"pos_{level}" if level > 1 else "pos"
            for level, step in enumerate(repeating, 1)
        }

    def records(self, start_urls: DataFrame, pages: DataFrame) -> DataFrame:
        df = self._open_pages(start_urls, "url", pages, self._root, "inner")
        value_columns = [
            col(name).alias(step.id)
            for step, name in self._names.items()
            if step.type != ELEMENT
        ]
        return df.select(*start_urls.columns, *self._positions.values(), *value_columns)

    def _open_pages(
        self, df: DataFrame, url_column: str, pages: DataFrame, step: Step, how: str
    ) -> DataFrame:
        """Join each row to its page on ``url_column`` and extract the child fields of ``step``."""
        joined = join_parsed_pages(
            df, pages, partial(extract, _page=self._record(step)), url_column, how
        )
        return self._unpack(joined, step, "_page", url_column)

    def _record(self, step: Step) -> Field:
        fields = {self._names[child]: self._field(child) for child in step.children}
        return Record(**fields) if fields else Text()

    def _field(self, step: Step) -> Field:
        if step.type == ELEMENT:
            item = self._record(step)
        else:
            item = {LINK: Attribute("href"), ATTRIBUTE: Attribute(step.attribute)}.get(
                step.type, Text()
            )
        return (Each if step.multiple else First)(step.css, item)

    def _unpack(
        self, df: DataFrame, parent: Step, struct_column: str, url_column: str
    ) -> DataFrame:
        """Flatten ``struct_column`` into one column per child of ``parent``, exploding repeats and following links."""
        child_columns = {step: self._names[step] for step in parent.children}
        df = df.withColumns(
            {name: col(struct_column)[name] for name in child_columns.values()}
        ).drop(struct_column)
        for step, name in child_columns.items():
            if step.repeats:
                df = self._exploded(df, step)
            elif step.multiple:
                df = df.withColumn(name, when(size(name) > 0, array_join(name, "\n")))

            if step.type == ELEMENT:
                df = self._unpack(df, step, name, url_column)
            elif step.type == LINK:
                df = df.withColumn(name, resolve_url(col(url_column), col(name)))
                if step.children:
                    df = self._open_pages(
                        materialize(df), name, self._linked_pages, step, "left"
                    )
            elif step.regex:
                df = df.withColumn(name, regexp_substr(col(name), lit(step.regex)))
        return df

    def _exploded(self, df: DataFrame, step: Step) -> DataFrame:
        name = self._names[step]
        position_column = self._positions[step]
        # Drop pages with no records, but use an outer explode for nested repeats to keep the parent record.
        explode = posexplode if position_column == "pos" else posexplode_outer
        df = df.select(
            *df.drop(name).columns, explode(name).alias(position_column, name)
        )
        return df.withColumn(position_column, col(position_column).cast("long") + 1)
