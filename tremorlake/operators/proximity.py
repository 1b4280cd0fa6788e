"""Exact proximity searches between events in space, time and magnitude.

*Probes* (query rows) are joined to *members* (candidate rows) on shared buckets (see ``Grid``). Earthquakes
cluster, so a plain join would be quadratic in the size of a dense sequence. Instead, a bucket with more
than ``crowd`` members is recursively split into bounding boxes. Using only its bounds, a box is pruned if
none of its members can match a probe, and resolved from its aggregates if all of them do. A probe is only
compared row by row with the members of small boxes on the boundary of its search window. No results are
dropped or capped, and without oversized buckets the search reduces to a single equi-join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from tremorlake.functions.sphere import AXES, has_valid_coordinates, unit_vector
from tremorlake.functions.times import epoch_micros
from tremorlake.operators.joins import BROADCAST_KEYS, SizedFrame, measure, salted_join
from tremorlake.sources.scratch import materialize

MAX_BUCKET_SIZE = 1024
_SLICES_PER_SPLIT = 16

Aggregate = Callable[[Column], Column]


def with_spacetime_coordinates(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns``, latitude, longitude, x, y, z and ``time`` for events with valid coordinates."""
    return events.where(has_valid_coordinates()).select(
        *columns,
        "latitude",
        "longitude",
        *(axis.alias(name) for name, axis in unit_vector().items()),
        epoch_micros().alias("time"),
    )


class BoundCondition(NamedTuple):
    """The predicate ``compare(member column, bound)``, where ``bound`` is an expression over probe columns."""

    column: str
    compare: Callable[[Column, Column], Column]
    bound: Column


class _SplitLevel(NamedTuple):
    """One level of splitting: the members in their child boxes, and the probes resolved at box level."""

    members: DataFrame
    answered: DataFrame


@dataclass(frozen=True)
class ProximitySearch:
    """Matches each probe to the members within ``reach`` that satisfy all ``limits``.

    ``reach`` is a squared chord length (see ``squared_chord_length``): either an expression over probe columns
    or the name of a member column. Both inputs need ``bucket``, x, y and z, and a pair may share at most one
    bucket. The inputs are read more than once, so they should be cheap to compute. ``slice_by`` optionally names
    the most selective column in ``limits``: boxes are split on that column alone until it is constant.
    """

    reach: Column | str
    limits: Sequence[BoundCondition] = ()
    crowd: int = MAX_BUCKET_SIZE
    slice_by: str | None = None

    def pairs(self, probes: DataFrame, members: DataFrame, member_id: str) -> DataFrame:
        """Return one row per match, with the probe's columns and a ``member`` struct."""

        def leave_unresolved(probe_boxes: DataFrame) -> DataFrame:
            return probe_boxes.withColumn("answer", lit(None).cast("boolean"))

        # Also split on a hash so that the pairs of identical members are spread across tasks.
        salted_members = members.withColumn("scatter", xxhash64(member_id))
        return self._descend(
            probes, salted_members, [], leave_unresolved, also_cut_by=["scatter"]
        )[0]

    def links(
        self, probes: DataFrame, members: DataFrame, node_column: str
    ) -> DataFrame:
        """Return edges (a, b) between ``node_column`` values, with the same connected components as ``pairs``.

        If an entire box matches a probe, the probe and the box's members are all linked to one representative.
        """
        box_aggs = [F.min(f"member.{node_column}").alias("whole")]
        matches, levels = self._descend(
            probes, members, box_aggs, self._take_whole_boxes
        )
        edges = [matches.select(node_column, f"member.{node_column}")]
        for level in levels:
            representatives = measure(
                level.answered.select("bucket", "answer").distinct()
            )
            edges.append(level.answered.select(node_column, "answer"))
            edges.append(
                representatives.join_to(level.members, ["bucket"]).select(
                    f"member.{node_column}", "answer"
                )
            )
        return _union_all([df.toDF("a", "b") for df in edges])

    def totals(
        self,
        probes: DataFrame,
        members: DataFrame,
        by: Sequence[str],
        measures: Mapping[str, Aggregate],
    ) -> DataFrame:
        """Aggregate the member columns in ``measures`` (by sum, min or max) for each probe group with matches."""

        def build_aggregates(struct_name: str) -> list[Column]:
            return [
                agg_fn(col(f"{struct_name}.{name}")).alias(name)
                for name, agg_fn in measures.items()
            ]

        box_aggs = [struct(*build_aggregates("member")).alias("whole")]
        matches, levels = self._descend(
            probes, members, box_aggs, self._take_whole_boxes
        )
        row_results = matches.select(
            *by, struct(*(f"member.{name}" for name in measures)).alias("answer")
        )
        results = _union_all(
            [row_results, *(level.answered.select(*by, "answer") for level in levels)]
        )
        return results.groupBy(*by).agg(*build_aggregates("answer"))

    def first(
        self, probes: DataFrame, members: DataFrame, by: Sequence[str]
    ) -> DataFrame:
        """Return the lowest ``rank`` among the matching members, as ``found``, for each probe group with matches.

        Each group is processed in a single task, so it should contain the probes of just one event.
        """

        def resolve_by_lowest_rank(probe_boxes: DataFrame) -> DataFrame:
            """Resolve boxes whose lowest-rank member matches, and prune those that can't beat a known match."""
            matched_rank = when(self._member_test("best"), col("best.rank"))
            guaranteed_rank = coalesce(
                "answer", when(self._holds_a_match(), col("worst"))
            )
            rank_upper_bound = least(
                "to_beat", F.min(guaranteed_rank).over(Window.partitionBy(*by))
            )
            ranked = probe_boxes.withColumn("answer", matched_rank).withColumn(
                "to_beat", rank_upper_bound
            )
            return ranked.where("to_beat IS NULL OR best.rank <= to_beat")

        box_aggs = [_lowest_rank_member(members), F.max("member.rank").alias("worst")]
        initial_probes = probes.withColumn("to_beat", lit(None).cast("long"))
        matches, levels = self._descend(
            initial_probes, members, box_aggs, resolve_by_lowest_rank
        )
        row_results = matches.select(*by, col("member.rank").alias("answer"))
        results = _union_all(
            [row_results, *(level.answered.select(*by, "answer") for level in levels)]
        )
        return results.groupBy(*by).agg(F.min("answer").alias("found"))

    def witnessed(
        self, probes: DataFrame, members: DataFrame, by: Sequence[str]
    ) -> DataFrame:
        """Return the probe groups with any match. Groups may be of any size and short-circuit on their first match."""

        def resolve_on_any_match(probe_boxes: DataFrame) -> DataFrame:
            matched = probe_boxes.where(
                self._member_test("best") | self._holds_a_match()
            )
            matched_groups = measure(matched.select(*by).distinct(), BROADCAST_KEYS)
            results = matched_groups.rows.withColumn("answer", lit(True))
            return matched_groups.join_to(probe_boxes, by, "left_anti").unionByName(
                results, allowMissingColumns=True
            )

        members = members.withColumn("rank", xxhash64(*members.columns))
        matches, levels = self._descend(
            probes, members, [_lowest_rank_member(members)], resolve_on_any_match
        )
        return _union_all(
            [matches.select(*by), *(level.answered.select(*by) for level in levels)]
        ).distinct()

    def _descend(
        self,
        probes: DataFrame,
        members: DataFrame,
        box_aggs: Sequence[Column],
        resolve_boxes: Callable[[DataFrame], DataFrame],
        also_cut_by: Sequence[str] = (),
    ) -> tuple[DataFrame, list[_SplitLevel]]:
        """Split oversized buckets level by level, and return the row-level matches and each level's box results."""
        predicate_columns = [limit.column for limit in self.limits] + (
            [self.reach] if isinstance(self.reach, str) else []
        )
        dimensions = list(dict.fromkeys([*AXES, *predicate_columns, *also_cut_by]))
        bounds = _bounds_aggregates(dimensions)
        members = members.select(
            "bucket", struct(*_member_columns(members)).alias("member")
        )
        is_oversized = col("size") > self.crowd

        oversized = measure(
            members.groupBy("bucket").agg(count("*").alias("size")).where(is_oversized)
        )
        leaf_probes = [_exclude_oversized_buckets(probes, oversized)]
        leaf_members = [_exclude_oversized_buckets(members, oversized)]
        levels = []
        to_split = measure(
            oversized.join_to(members, ["bucket"], "left_semi")
            .groupBy("bucket")
            .agg(*bounds)
        )
        while not to_split.is_empty:
            members = materialize(
                _split_oversized_boxes(members, to_split, dimensions, self.slice_by),
                "boxed",
            )
            boxes = measure(members.groupBy("parent", "bucket").agg(*bounds, *box_aggs))
            probe_boxes = boxes.join_to(
                probes.withColumnRenamed("bucket", "parent"), ["parent"]
            )
            probe_boxes = resolve_boxes(
                probe_boxes.where(_all_of(self._box_tests(every=False)))
            )
            probe_boxes = materialize(
                probe_boxes.select(*probes.columns, "answer"), "visits"
            )
            levels.append(
                _SplitLevel(members, probe_boxes.where(col("answer").isNotNull()))
            )

            probes = probe_boxes.where(col("answer").isNull()).drop("answer")
            members = members.drop("parent")
            oversized = boxes.where(is_oversized)
            leaf_probes.append(_exclude_oversized_buckets(probes, oversized))
            leaf_members.append(_exclude_oversized_buckets(members, oversized))
            # A box of identical members leaves no probe unresolved, so the loop terminates.
            to_split = measure(
                oversized.join_to(probes.select("bucket").distinct(), ["bucket"])
            )

        # Hint a sort-merge join: Spark can't estimate the grid's row fan-out, so it must not auto-broadcast.
        candidates = salted_join(
            _union_all(leaf_probes),
            _union_all(leaf_members).hint("merge"),
            ["bucket"],
            "inner",
        )
        return candidates.where(self._member_test("member")), levels

    def _take_whole_boxes(self, probe_boxes: DataFrame) -> DataFrame:
        """Set ``answer`` to the box aggregate ``whole`` where all members of the box match."""
        return probe_boxes.withColumn(
            "answer", when(_all_of(self._box_tests(every=True)), col("whole"))
        )

    def _reach(self, struct_name: str) -> Column:
        return (
            col(f"{struct_name}.{self.reach}")
            if isinstance(self.reach, str)
            else self.reach
        )

    def _member_test(self, struct_name: str) -> Column:
        predicates = [
            compare(col(f"{struct_name}.{column}"), bound)
            for column, compare, bound in self.limits
        ]
        squared_distance = _squared_length(
            f"{struct_name}.{axis} - {axis}" for axis in AXES
        )
        return _all_of([*predicates, squared_distance <= self._reach(struct_name)])

    def _holds_a_match(self) -> Column:
        """Check whether a box that survived pruning is guaranteed to contain a match.

        Some member lies on each bound of the box, so a match exists if at most one limit is only partly satisfied.
        """
        *limit_predicates, all_in_range = self._box_tests(every=True)
        return all_in_range & (
            sum((~predicate).cast("int") for predicate in limit_predicates) <= 1
        )

    def _box_tests(self, every: bool) -> list[Column]:
        """Return a box-level predicate for each limit, followed by one for the distance.

        With ``every``, they check that all members of the box pass; otherwise, that any member could.
        """
        predicates = []
        for column, compare, bound in self.limits:
            low, high = (
                compare(col(f"{side}.{column}"), bound) for side in ("low", "high")
            )
            predicates.append(low & high if every else low | high)
        axis_deltas = (f"low.{axis} - {axis}, {axis} - high.{axis}" for axis in AXES)
        offsets = (
            f"least({deltas})" if every else f"greatest({deltas}, 0)"
            for deltas in axis_deltas
        )
        return [
            *predicates,
            _squared_length(offsets) <= self._reach("low" if every else "high"),
        ]


def _member_columns(members: DataFrame) -> list[str]:
    return [name for name in members.columns if name != "bucket"]


def _lowest_rank_member(members: DataFrame) -> Column:
    """Select a box's lowest-rank member. Per-field ``min_by`` allows hash aggregation; a struct would need a sort."""
    fields = (
        min_by(f"member.{name}", "member.rank").alias(name)
        for name in _member_columns(members)
    )
    return struct(*fields).alias("best")


def _all_of(predicates: Iterable[Column]) -> Column:
    return reduce(and_, predicates)


def _squared_length(components: Iterable[str]) -> Column:
    return expr(
        " + ".join(f"({component}) * ({component})" for component in components)
    )


def _bounds_aggregates(dimensions: Sequence[str]) -> list[Column]:
    low, high = (
        ", ".join(f"{agg_fn}(member.{name}) AS {name}" for name in dimensions)
        for agg_fn in ("min", "max")
    )
    return [
        expr("count(*) AS size"),
        expr(f"struct({low}) AS low"),
        expr(f"struct({high}) AS high"),
    ]


def _split_oversized_boxes(
    members: DataFrame,
    oversized: SizedFrame,
    dimensions: Sequence[str],
    slice_by: str | None,
) -> DataFrame:
    """Assign the members of oversized boxes to child boxes. The fewer dimensions vary, the more slices each gets."""

    def slice_index_sql(name: str, num_slices: int | str) -> str:
        value, low, high = (
            f"{struct_name}.{name}" for struct_name in ("member", "low", "high")
        )
        return f"if({value} = {high}, {num_slices}, width_bucket({value}, {low}, {high}, {num_slices}))"

    varying_count_sql = " + ".join(
        f"int(low.{name} < high.{name})" for name in dimensions
    )
    slices_per_dimension = expr(
        f"ceil(pow({_SLICES_PER_SPLIT}, 1 / greatest({varying_count_sql}, 1)))"
    )
    child_bucket = expr(
        f"xxhash64(bucket, {', '.join(slice_index_sql(name, 'parts') for name in dimensions)})"
    )
    if slice_by:
        slice_bucket = expr(
            f"xxhash64(bucket, {slice_index_sql(slice_by, _SLICES_PER_SPLIT)})"
        )
        child_bucket = when(
            expr(f"low.{slice_by} < high.{slice_by}"), slice_bucket
        ).otherwise(child_bucket)
    with_bounds = oversized.join_to(members, ["bucket"]).withColumn(
        "parts", slices_per_dimension
    )
    return with_bounds.select(
        col("bucket").alias("parent"), child_bucket.alias("bucket"), "member"
    )


def _exclude_oversized_buckets(df: DataFrame, oversized: SizedFrame) -> DataFrame:
    return oversized.join_to(df, ["bucket"], "left_anti")


def _union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
