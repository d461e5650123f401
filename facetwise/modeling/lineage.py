"""The lineage of calculated fields: a JSON array of the relationship ids crossed, then the column id read."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetwise.functions.arrays import array_or_empty, collect_ordered_list
from facetwise.operators.joins import repartition_for_skew_join, union_by_name
from facetwise.sources.tables import write_table
from facetwise.sources.workspace import new_scratch_path

MODEL = ["project_id", "model_name"]

_WHITESPACE = r"[ \t\r\n]*+"
_INTEGER = rf"{_WHITESPACE}-?(?!0[0-9])[0-9]++{_WHITESPACE}"
_INTEGER_LIST = rf"\A{_WHITESPACE}\[{_INTEGER}(?:,{_INTEGER})*+\]{_WHITESPACE}\z"


def parse_calculated_fields(columns: DataFrame) -> DataFrame:
    """The calculated fields with the id that each ``reads`` and the relationships that it ``crosses``.

    Both are null where the lineage is not a non-empty array of integers.
    """
    numbers = F.regexp_extract_all("lineage", F.lit("-?[0-9]+"), 0)
    steps = F.when(
        F.col("lineage").rlike(_INTEGER_LIST), numbers.try_cast("array<bigint>")
    )
    return (
        columns.filter("is_calculated")
        .withColumn("_steps", steps)
        .withColumn("reads", F.try_element_at("_steps", F.lit(-1)))
        .withColumn("crosses", F.slice("_steps", 1, F.array_size("_steps") - 1))
        .drop("_steps")
    )


def get_valid_relations(columns: DataFrame, relations: DataFrame) -> DataFrame:
    """The relations with both ends in their project, each end's model and column given as ``from`` and ``to``."""
    for end in ("from", "to"):
        ends = columns.select(
            "project_id", "column_id", F.struct("model_name", "column_name")
        )
        relations = relations.join(
            ends.toDF("project_id", f"{end}_column_id", end),
            ["project_id", f"{end}_column_id"],
        )
    return relations


def build_relation_handles(columns: DataFrame, links: DataFrame) -> DataFrame:
    """For each end of the usable relations ``links``, the ``column_name`` by which its model reaches the other.

    A handle is named after the ``other_model``. If a source column or an earlier handle has that name, it
    gains the name of the other end's column. ``place`` is its position among its model's handles.
    """

    def seen_from(near: str, far: str) -> Column:
        other = F.struct(
            "relation_id", F.lit(near).alias("end"), F.col(far).alias("other")
        )
        return F.struct(
            F.col(near)["model_name"].alias("model_name"), other.alias("link")
        )

    def name_next(taken: Column, link: Column) -> Column:
        model = link["other"]["model_name"]
        column = link["other"]["column_name"]
        return F.array_append(
            taken,
            F.concat_ws("_", model, F.when(F.array_contains(taken, model), column)),
        )

    sources = F.collect_list(
        F.when(~F.col("is_calculated"), F.col("column_name"))
    ).cast("array<string>")
    names = F.slice(
        F.aggregate("links", "sources", name_next),
        F.size("sources") + 1,
        F.size("links"),
    )
    return (
        links.select(
            "project_id",
            F.inline(F.array(seen_from("from", "to"), seen_from("to", "from"))),
        )
        .groupBy(*MODEL)
        .agg(F.sort_array(F.collect_list("link")).alias("links"))
        .join(columns.groupBy(*MODEL).agg(sources.alias("sources")), MODEL)
        .select(
            *MODEL,
            F.posexplode(F.arrays_zip("links", names.alias("name"))).alias(
                "place", "handle"
            ),
        )
        .selectExpr(
            *MODEL,
            "place",
            "handle.links.relation_id",
            "handle.links.other.model_name AS other_model",
            "handle.name AS column_name",
        )
    )


def build_field_expressions(
    columns: DataFrame, relations: DataFrame, handles: DataFrame | None = None
) -> DataFrame:
    """Each calculated field's lineage as the ``expression`` of a manifest, such as ``SUM(orders."amount")``.

    The expression is null, and ``problem`` tells why, if the lineage is ``unreadable``, names an
    ``unknown_relationship`` or ``unknown_column``, or is ``disconnected``: a relationship does not touch
    the model reached so far, or the column is not in the last one. Each step is the name of a handle; pass
    the :func:`relation_handles` if they are at hand.
    """
    if handles is None:
        handles = build_relation_handles(
            columns, get_valid_relations(columns, relations)
        )
    ends = collect_ordered_list(
        F.struct("model_name", "other_model", "column_name"), "place"
    ).alias("ends")
    fields = parse_calculated_fields(columns)
    paths = (
        fields.select(
            "column_id",
            "project_id",
            F.posexplode("crosses").alias("place", "relation_id"),
        )
        .join(
            repartition_for_skew_join(
                handles.groupBy("project_id", "relation_id").agg(ends)
            ),
            ["project_id", "relation_id"],
            "left",
        )
        .groupBy("column_id")
        .agg(collect_ordered_list("ends", "place").alias("links"))
    )
    targets = columns.select(
        "project_id",
        F.col("column_id").alias("reads"),
        F.struct("model_name", "column_name").alias("target"),
    )

    def walk(model: Column, path: Column) -> Column:
        return F.struct(model, path).cast("struct<model: string, path: string>")

    def cross(so_far: Column, ends: Column) -> Column:
        handle = F.get(
            F.filter(ends, lambda end: end["model_name"] == so_far["model"]), 0
        )
        return walk(
            handle["other_model"],
            F.concat(so_far["path"], handle["column_name"], F.lit(".")),
        )

    problem = (
        F.when(F.col("crosses").isNull() | F.col("aggregation").isNull(), "unreadable")
        .when(F.exists("links", F.isnull), "unknown_relationship")
        .when(F.col("target").isNull(), "unknown_column")
        .when(
            ~F.col("walked.model").eqNullSafe(F.col("target.model_name")),
            "disconnected",
        )
    )
    spelled = F.format_string(
        '%s(%s"%s")', "aggregation", "walked.path", "target.column_name"
    )
    return (
        fields.join(paths, "column_id", "left")
        .join(targets, ["project_id", "reads"], "left")
        .withColumn(
            "walked",
            F.aggregate(
                array_or_empty("links"), walk(F.col("model_name"), F.lit("")), cross
            ),
        )
        .withColumns(
            {"expression": F.when(problem.isNull(), spelled), "problem": problem}
        )
        .select(
            "column_id",
            "project_id",
            "model_name",
            "column_name",
            "expression",
            "problem",
        )
    )


def resolve_evaluation_order(columns: DataFrame) -> DataFrame:
    """Follow every calculated field to the source column that it finally reads.

    ``status`` is ``ok``, with the ``depth`` at which the field can be evaluated and its
    ``root_column_id``; ``broken`` if a link on the way is unreadable or dangling; or ``cyclic``.

    Each pass lets every open field jump to where the field that it points at has got to, so a chain of
    length n needs about log n passes. A pass that settles nothing has only cycles left.
    """
    targets = columns.select(
        "project_id",
        F.col("column_id").alias("reads"),
        F.col("is_calculated").alias("goes_on"),
    )
    first_status = F.when(F.col("goes_on").isNull(), "broken").when(
        ~F.col("goes_on"), "ok"
    )
    fields = _stored(
        parse_calculated_fields(columns)
        .join(targets, ["project_id", "reads"], "left")
        .withColumns({"depth": F.lit(1).cast("bigint"), "status": first_status})
        .select("column_id", "project_id", "reads", "depth", "status")
    )
    is_open = F.col("status").isNull()
    open_before = None
    open_now = fields.filter(is_open).count()
    while open_now not in (0, open_before):
        fields = _stored(
            union_by_name(
                fields.filter(~is_open), _advance_lineage_pointers(fields, is_open)
            )
        )
        open_before = open_now
        open_now = fields.filter(is_open).count()

    is_ok = F.col("status") == "ok"
    return fields.select(
        "column_id",
        "project_id",
        F.coalesce("status", F.lit("cyclic")).alias("status"),
        F.when(is_ok, F.col("depth")).cast("int").alias("depth"),
        F.when(is_ok, F.col("reads")).alias("root_column_id"),
    )


def _stored(fields: DataFrame) -> DataFrame:
    """A written table has a true size; a checkpoint would keep an estimate that squares with every pass."""
    return write_table(fields, new_scratch_path(fields.sparkSession, "lineage"))


def _advance_lineage_pointers(fields: DataFrame, is_open: Column) -> DataFrame:
    onward = fields.select(
        F.col("column_id").alias("reads"),
        F.struct("reads", "depth", "status").alias("onward"),
    )
    depth = (F.col("depth") + F.col("onward.depth")).alias("depth")
    jumped = fields.filter(is_open).join(onward, "reads")
    return jumped.select(
        "column_id", "project_id", "onward.reads", depth, "onward.status"
    )
