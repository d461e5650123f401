"""Evaluate expressions with relationship paths and aggregates on a model, using joins that preserve its row count.

Paths are evaluated from the last hop backwards. A to-one path joins the lookup tables to each other first,
so the model is joined only once. A to-many path is pre-aggregated by foreign key at every level before it
is joined, which prevents fan-out between paths and reduces a parent's children to one row in the join.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetwise.functions import quote
from facetwise.operators.intervals import overlap_join
from facetwise.operators.joins import (
    BROADCAST_ROWS,
    bloom_filter_rows,
    salted_join,
    repartition_for_skew_join,
)
from facetwise.plans.expressions import (
    Aggregate,
    Name,
    replace_aggregates,
    replace_names,
    quote_name,
    to_string_literal,
)
from facetwise.plans.manifest import (
    Field,
    Manifest,
    ManifestError,
    find,
    get_declaration,
)
from facetwise.plans.paths import Hop, fans_out, split_first_hop, follow
from facetwise.plans.types import to_spark_type
from facetwise.sources.workspace import checkpoint

# Maximum size of the broadcast Bloom filter of parent keys, and the range of keys per block that keeps it selective.
_BLOOM_FILTER_BLOCKS = 1 << 22
_KEYS_PER_BLOCK = range(4, 32)


def typed(manifest: Manifest, field: Field, sql: str) -> str:
    """Cast ``sql`` to the field's declared type. For an enum, map the stored value to its member name."""
    enum = find(manifest.enums, field.type or "")
    if enum:
        cases = (
            f"WHEN {to_string_literal(value)} THEN {to_string_literal(name)}"
            for name, value in enum.members.items()
        )
        return f"(CASE string({sql}) {' '.join(cases)} END)"
    data_type = to_spark_type(field.type)
    return f"CAST({sql} AS {data_type})" if data_type else f"({sql})"


def join_on_hop(
    source_df: DataFrame,
    target_df: DataFrame,
    hop: Hop,
    prefix: str,
    how: str = "inner",
) -> DataFrame:
    """Join a hop's source rows to its target rows, whose join columns are prefixed with ``prefix``.

    An equi-join with additional predicates may compare many pairs per key, which the input size does not
    reflect, so its join keys are salted. A condition with only range predicates uses a binned range join.
    """
    condition = F.expr(hop.join_condition(prefix))
    if hop.on_keys:
        return source_df.join(target_df, condition, how)
    if hop.equated:
        join_keys = {f"_equated{i}": pair for i, pair in enumerate(hop.equated)}
        source_df = source_df.withColumns(
            {key: F.col(quote(column)) for key, (column, _) in join_keys.items()}
        )
        target_df = target_df.withColumns(
            {
                key: F.col(quote(prefix + column))
                for key, (_, column) in join_keys.items()
            }
        )
        return salted_join(
            source_df, target_df, list(join_keys), how, condition=condition
        ).drop(*join_keys)
    if hop.spans:
        source_range, target_range = hop.spans
        if how != "inner" and not source_range.is_point:
            raise ManifestError(
                f"A range of {hop.source!r} can hold many rows, so {hop.relationship!r} is not to-one"
            )
        return overlap_join(
            source_df,
            target_df,
            source_range,
            target_range.prefixed(prefix),
            condition,
            how,
        )
    return source_df.join(target_df, condition, how)


class FieldJoiner:
    """Add path expressions as columns to a model's rows. ``rows`` maps a model name to a DataFrame of its base columns.

    Declared keys are not checked for uniqueness: a duplicate key on a to-one side duplicates the matching rows.
    """

    def __init__(self, manifest: Manifest, rows: Callable[[str], DataFrame]) -> None:
        self.manifest, self.rows = manifest, rows
        self._numbers = count()

    def new_name(self) -> str:
        return f"_field{next(self._numbers)}_"

    def select(self, model: str, expressions: Mapping[str, str]) -> DataFrame:
        """Evaluate ``expressions`` for every row of ``model``, returning one column per expression."""
        return self.attach(self.rows(model), model, expressions).select(
            *map(quote, expressions)
        )

    def attach(
        self,
        df: DataFrame,
        model: str,
        expressions: Mapping[str, str],
        filtered: bool = False,
    ) -> DataFrame:
        """Add one column per expression to ``df``, which holds base columns of ``model``.

        If ``df`` is ``filtered``, child rows with no parent in it are pruned before aggregation, using a broadcast
        semi-join when there are few parent keys and a Bloom filter otherwise.
        """
        aggregates: dict[Hop, dict[Aggregate, str]] = defaultdict(
            lambda: defaultdict(self.new_name)
        )
        lookups: dict[Hop, dict[str, str]] = defaultdict(
            lambda: defaultdict(self.new_name)
        )

        def register_aggregate(aggregate: Aggregate) -> str:
            hop, argument = split_first_hop(self.manifest, model, aggregate.argument)
            return aggregates[hop][replace(aggregate, argument=argument)]

        def resolve_column(name: Name) -> str | None:
            hops, _ = follow(self.manifest, model, name)
            if hops and hops[0].to_many:
                raise ManifestError(
                    f"{'.'.join(name)} reaches many rows, so it needs an aggregate"
                )
            if hops:
                return lookups[hops[0]][quote_name(name[1:])]
            field = find(self.manifest.columns_of(model), name[0])
            if field and field.calculated:
                return ".".join(
                    [
                        typed(self.manifest, field, rewrite_sql(field.expression)),
                        *map(quote, name[1:]),
                    ]
                )
            return None

        def rewrite_sql(sql: str) -> str:
            return replace_names(
                replace_aggregates(sql, register_aggregate), resolve_column
            )

        new_exprs = [
            f"{rewrite_sql(sql)} AS {quote(name)}" for name, sql in expressions.items()
        ]
        replaced_names = {name.lower() for name in expressions}
        passthrough_cols = [
            quote(name) for name in df.columns if name.lower() not in replaced_names
        ]
        parent_df = df
        for hop, aliases in aggregates.items():
            df = self._join_aggregates(
                df, hop, aliases, *self._children(parent_df, hop, filtered)
            )
        for hop, aliases in lookups.items():
            df = self._join_lookup(
                df, hop, {name: sql for sql, name in aliases.items()}
            )
        return df.selectExpr(*passthrough_cols, *new_exprs)

    def partial(self, model: str, aggregate: Aggregate) -> str:
        """Return the SQL for the partial aggregate of one ``model`` row. A distinct aggregate must not fan out."""
        if aggregate.distinct:
            return aggregate.argument
        if fans_out(self.manifest, model, aggregate.argument):
            return aggregate.over(aggregate.argument)
        return (
            f"bigint(isnotnull({aggregate.argument}))"
            if aggregate.function == "count"
            else aggregate.argument
        )

    def reach(
        self,
        df: DataFrame,
        model: str,
        argument: str,
        name: str,
        passthrough_cols: Sequence[str],
    ) -> DataFrame:
        """Return ``passthrough_cols`` with each value of ``argument`` reachable from ``df``, possibly with duplicates.

        The path is traversed from the first hop forwards, so each table on it is shuffled once.
        """
        quoted_cols = [quote(column) for column in passthrough_cols]
        if not fans_out(self.manifest, model, argument):
            return self.attach(df, model, {name: argument}).select(*quoted_cols, name)
        hop, remainder = split_first_hop(self.manifest, model, argument)
        prefix, join_keys = self._far_keys(hop.backwards)
        source_df = self.attach(df, model, join_keys).select(
            *quoted_cols, *map(quote, join_keys)
        )
        if get_declaration(
            self.manifest.models, model, "model"
        ).primary_key not in hop.columns_of(model):
            source_df = repartition_for_skew_join(source_df.distinct())
        joined_df = join_on_hop(self.rows(hop.target), source_df, hop.backwards, prefix)
        return self.reach(joined_df, hop.target, remainder, name, passthrough_cols)

    def related_rows(self, df: DataFrame, hop: Hop) -> DataFrame:
        """Return the hop's target rows that match a row of ``df``, possibly with duplicates."""
        prefix, join_keys = self._far_keys(hop.backwards)
        keys_df = self.attach(df, hop.source, join_keys).select(*map(quote, join_keys))
        return join_on_hop(
            self.rows(hop.target),
            repartition_for_skew_join(keys_df.distinct()),
            hop.backwards,
            prefix,
        ).drop(*join_keys)

    def _children(
        self, parent_df: DataFrame, hop: Hop, filtered: bool
    ) -> tuple[DataFrame, bool]:
        """Return the hop's target rows, and whether they were pruned using the join keys of ``parent_df``."""
        child_df = self.rows(hop.target)
        if not (filtered and hop.on_keys):
            return child_df, False
        prefix, join_keys = self._far_keys(hop.backwards)
        keys_df = checkpoint(
            self.attach(parent_df, hop.source, join_keys).select(*map(quote, join_keys))
        )
        if (num_keys := keys_df.count()) <= BROADCAST_ROWS:
            return (
                child_df.join(
                    F.broadcast(keys_df),
                    F.expr(hop.backwards.join_condition(prefix)),
                    "left_semi",
                ),
                True,
            )
        if num_keys > _BLOOM_FILTER_BLOCKS * _KEYS_PER_BLOCK.stop:
            return child_df, False
        keys_df = keys_df.select(
            *[quote(prefix + name) for name in hop.columns_of(hop.source, repeats=True)]
        )
        target_cols = hop.columns_of(hop.target, repeats=True)
        foreign_keys = [
            F.col(quote(name)).try_cast(key.dataType)
            for name, key in zip(target_cols, keys_df.schema)
        ]
        return (
            bloom_filter_rows(
                child_df,
                foreign_keys,
                keys_df,
                min(num_keys // _KEYS_PER_BLOCK.start + 1, _BLOOM_FILTER_BLOCKS),
            ),
            True,
        )

    def _far_keys(self, hop: Hop) -> tuple[str, dict[str, str]]:
        prefix = self.new_name()
        return prefix, {
            prefix + column: quote(column) for column in hop.columns_of(hop.target)
        }

    def _join_lookup(
        self, df: DataFrame, hop: Hop, expressions: Mapping[str, str]
    ) -> DataFrame:
        prefix, join_keys = self._far_keys(hop)
        return join_on_hop(
            df,
            self.select(hop.target, {**join_keys, **expressions}),
            hop,
            prefix,
            "left",
        )

    def _join_aggregates(
        self,
        df: DataFrame,
        hop: Hop,
        aliases: Mapping[Aggregate, str],
        child_df: DataFrame,
        filtered: bool,
    ) -> DataFrame:
        additive = {
            name: aggregate
            for aggregate, name in aliases.items()
            if not aggregate.distinct
        }
        if additive:
            prefix, join_keys = self._far_keys(hop)
            partials = join_keys | {
                name: self.partial(hop.target, aggregate)
                for name, aggregate in additive.items()
            }
            partials_df = self.attach(child_df, hop.target, partials, filtered).select(
                *map(quote, partials)
            )
            df = self._join_totals(df, hop, partials_df, prefix, additive)
        for aggregate, name in aliases.items():
            if aggregate.distinct:
                prefix, join_keys = self._far_keys(hop)
                values_df = self.reach(
                    self.attach(child_df, hop.target, join_keys),
                    hop.target,
                    aggregate.argument,
                    name,
                    join_keys,
                )
                df = self._join_totals(df, hop, values_df, prefix, {name: aggregate})
        return df

    def _join_totals(
        self,
        df: DataFrame,
        hop: Hop,
        target_df: DataFrame,
        prefix: str,
        aggregates: Mapping[str, Aggregate],
    ) -> DataFrame:
        merge_exprs = [
            F.expr(aggregate.merge(name)).alias(name)
            for name, aggregate in aggregates.items()
        ]
        condition = F.expr(hop.join_condition(prefix))
        primary_key = get_declaration(
            self.manifest.models, hop.source, "model"
        ).primary_key
        if hop.on_keys:
            totals_df = target_df.groupBy(
                *[quote(prefix + name) for name in hop.columns_of(hop.target)]
            ).agg(*merge_exprs)
            return df.join(
                (
                    totals_df
                    if primary_key in hop.columns_of(hop.source)
                    else repartition_for_skew_join(totals_df)
                ),
                condition,
                "left",
            )
        if not primary_key:
            raise ManifestError(
                f"{hop.source!r} needs a primary key to aggregate over {hop.relationship!r}"
            )
        key_alias = self.new_name()
        joined_df = join_on_hop(self.rows(hop.source), target_df, hop, prefix)
        totals_df = joined_df.groupBy(F.col(quote(primary_key)).alias(key_alias)).agg(
            *merge_exprs
        )
        return df.join(totals_df, F.col(quote(primary_key)) == F.col(key_alias), "left")
