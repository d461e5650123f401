"""Join and collect related rows. Columns are given as mappings from output name to SQL expression."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetwise.functions import quote
from facetwise.functions.arrays import array_or_empty, collect_ordered_list
from facetwise.operators.joins import salted_join
from facetwise.operators.ranking import top_n_per_group
from facetwise.plans.fields import FieldJoiner, join_on_hop
from facetwise.plans.manifest import ManifestError, SortKey, get_declaration
from facetwise.plans.paths import Hop


def join_related_pairs(
    joiner: FieldJoiner,
    hop: Hop,
    source_columns: Mapping[str, str],
    target_columns: Mapping[str, str],
) -> DataFrame:
    """Return one row per matching pair of source and target rows.

    A hot key skews the join output, which Spark cannot detect from the input size, so equi-joins
    are salted. Salting inspects the source side's keys, so use the larger model as the source.
    """
    source_exprs = _assign_numbered_aliases("_near", source_columns.values())
    target_exprs = _assign_numbered_aliases("_far", target_columns.values())
    if hop.on_keys:
        source_keys = _get_join_keys(hop, hop.source)
        target_keys = _get_join_keys(hop, hop.target)
        source_df = joiner.select(hop.source, source_keys | source_exprs)
        pairs_df = salted_join(
            source_df,
            joiner.select(hop.target, target_keys | target_exprs),
            list(source_keys),
        )
    else:
        condition_exprs = {
            f"_tested_{name}": quote(name) for name in hop.columns_of(hop.target)
        }
        source_df = joiner.attach(joiner.rows(hop.source), hop.source, source_exprs)
        pairs_df = join_on_hop(
            source_df,
            joiner.select(hop.target, condition_exprs | target_exprs),
            hop,
            "_tested_",
        )
    return pairs_df.select(*source_exprs, *target_exprs).toDF(
        *source_columns, *target_columns
    )


def collect_top_related_rows(
    joiner: FieldJoiner,
    hop: Hop,
    source_columns: Mapping[str, str],
    target_columns: Mapping[str, str],
    n: int,
    output_column: str,
) -> DataFrame:
    """Return each source row with its top ``n`` target rows as an array of structs in ``output_column``."""
    sort_keys = get_declaration(
        joiner.manifest.relationships, hop.relationship, "relationship"
    ).sort_keys
    if not sort_keys or not hop.on_keys:
        raise ManifestError(
            f"Relationship {hop.relationship!r} needs sort keys and a condition on keys"
        )
    if primary_key := get_declaration(
        joiner.manifest.models, hop.target, "model"
    ).primary_key:
        sort_keys = [*sort_keys, SortKey(primary_key)]
    sort_exprs = _assign_numbered_aliases(
        "_sort", [quote(key.name) for key in sort_keys]
    )
    order_by = [
        F.desc_nulls_last(column) if key.descending else F.asc_nulls_last(column)
        for column, key in zip(sort_exprs, sort_keys)
    ]

    join_keys = _get_join_keys(hop, hop.target)
    struct_fields = ", ".join(
        f"{sql} AS {quote(name)}" for name, sql in target_columns.items()
    )
    children_df = joiner.select(
        hop.target, join_keys | sort_exprs | {"_child": f"struct({struct_fields})"}
    )
    top_n_df = top_n_per_group(
        children_df,
        list(join_keys),
        order_by if primary_key else [*order_by, "_child"],
        n,
    )
    arrays_df = top_n_df.groupBy(*join_keys).agg(
        collect_ordered_list("_child", "rank").alias("_children")
    )

    source_exprs = _assign_numbered_aliases("_near", source_columns.values())
    parents_df = joiner.select(
        hop.source, _get_join_keys(hop, hop.source) | source_exprs
    )
    return (
        parents_df.join(arrays_df, list(join_keys), "left")
        .select(*source_exprs, array_or_empty("_children"))
        .toDF(*source_columns, output_column)
    )


def _get_join_keys(hop: Hop, model: str) -> dict[str, str]:
    return _assign_numbered_aliases(
        "_key", map(quote, hop.columns_of(model, repeats=True))
    )


def _assign_numbered_aliases(prefix: str, expressions) -> dict[str, str]:
    return {f"{prefix}{index}": sql for index, sql in enumerate(expressions)}
