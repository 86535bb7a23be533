"""Find all pairs of names within a maximum edit distance, using only equi-joins.

Each name is split into ``k + 1`` segments separated by one-character gaps. A single edit, even a transposition,
affects at most one segment, so a name within ``k`` edits contains one segment unchanged at a nearby position (Li et
al., "Pass-Join", 2011). Names that share a segment form a *block*, and only names in the same block are compared.

Real names share long boilerplate, so some blocks grow with the data. Removing the shared segment from two names
does not increase their distance, so an oversized block is the same problem on shorter strings and is split
recursively. These splits target the substring in which the members differ, with the common prefix and suffix
attached to the outer segments. Recursion stops when every block is small or cannot be split further. Names too short
to segment are blocked on their deletion variants, with up to ``k`` characters deleted (Bocek et al., 2007). None of
these steps loses a matching pair.

In a large table, nearly every name would be split again, and each level multiplies the row count. The first level
then blocks on ``projections`` instead: a fixed number of keys per name that boilerplate does not skew. Only the few
blocks that are still oversized are split. If one side is much smaller, a Bloom filter of its keys drops most of the
other side's keys before the shuffle.

Blocks store only a hash and a sketch of each name. The full strings are joined back to the deduplicated candidates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zvirka.concurrency import run_concurrently
from zvirka.functions.distance import (
    SKETCH_FIELDS,
    edit_sketch,
    osa_distance,
    sketches_within,
)
from zvirka.functions.logic import column, quoted
from zvirka.functions.projections import (
    ALPHABET_SIZE,
    build_covering_projections,
    projection_keys,
)
from zvirka.functions.text import common_prefix_length, common_suffix_length
from zvirka.operators.buckets import open_bucketed, store_bucketed
from zvirka.operators.lookup import LookupTable
from zvirka.operators.skew import to_key_sizes, skew_join
from zvirka.scratch import materialize, temporary_tables
from zvirka.sources.files import (
    has_success_marker,
    write_success_marker,
    glob_paths,
    replace_folder,
)
from zvirka.sources.sinks import write_table

# Cost is measured in sketch comparisons, each a few XORs and bit counts.
# Blocks above this budget are oversized. Splitting multiplies rows, so smaller blocks are cheaper to compare directly.
BLOCK_BUDGET = 80_000_000
# Total character count at which projections are used first. Below it, skew is rare and one split yields fewer rows.
PROJECTED_LETTERS = 4_000_000
# Oversized blocks have thousands of members, so sampling one name in this many is enough to detect them.
SIZE_SAMPLE = 16
# Maximum number of oversized blocks to broadcast (three numbers each). Above this, a shuffle join is used.
BROADCAST_BLOCKS = 1_000_000
# Maximum Bloom filter size in 64-bit words, allocated at one per 8 keys. Above 32 keys per word it filters too little.
FILTER_WORDS = 1_000_000
# A persisted index splits blocks that contain more names than this.
INDEX_BLOCK_NAMES = 4_000
# Above this edit distance, short names have so many deletion variants that a tiled join of a single block is cheaper.
MAX_VARIANT_EDITS = 3


def find_fuzzy_pairs(
    left: DataFrame,
    right: DataFrame,
    left_name: str,
    right_name: str,
    max_distance: int = 2,
    *,
    where: Column | None = None,
    unequal_among: DataFrame | None = None,
    one_way: bool = False,
    block_budget: int = BLOCK_BUDGET,
) -> DataFrame:
    """Return all left/right row pairs whose names are within ``max_distance`` edits, with their ``distance``.

    Each input must have one row per name, and their column names must not overlap; use ``fuzzy_join`` for inputs
    with duplicates. Both are read more than once. Null names never match. ``where`` is an additional predicate on
    each pair, applied before the distance is computed. ``block_budget`` affects only performance.

    Exact matches are paired in every block they belong to. To exclude them, pass ``unequal_among``, a single-column
    DataFrame of the distinct names across both sides. They are then dropped in the block join, before the lookup.
    ``one_way`` is for inputs with the same names on both sides, and returns only one of (a, b) and (b, a).
    """
    if max_distance < 0:
        raise ValueError("max_distance must not be negative")
    names = _init_blocks(left, left_name, True)
    if left.select(column(left_name)).sameSemantics(right.select(column(right_name))):
        # Spark reuses one shuffle when the two sides differ only by a literal.
        sketched = materialize(names)
        names = sketched.withColumn("_is_left", F.lit(True)).union(
            sketched.withColumn("_is_left", F.lit(False))
        )
    else:
        names = names.union(_init_blocks(right, right_name, False))

    def join_within_blocks(
        blocks: DataFrame, skewed_sizes: DataFrame | None
    ) -> DataFrame:
        # Force a sort-merge join: the optimizer does not know that splitting multiplies rows and might broadcast them.
        left_blocks = _select_side(blocks.filter("_is_left"), "_left_").hint("merge")
        right_blocks = _select_side(blocks.filter("NOT _is_left"), "_right_")
        if skewed_sizes is None:
            return left_blocks.join(right_blocks, "_block")
        return skew_join(left_blocks, right_blocks, "_block", sizes=skewed_sizes)

    block_pairs = reduce(
        DataFrame.unionByName,
        (
            join_within_blocks(*level)
            for level in _iter_block_levels(names, max_distance, block_budget)
        ),
    )
    where = F.lit(True) if where is None else where
    if one_way:
        block_pairs = block_pairs.filter("_left_id <= _right_id")
        where &= F.expr("_left_id < _right_id") | (
            column(left_name) <= column(right_name)
        )
    if unequal_among is None:
        candidates = _filter_by_sketch(block_pairs, max_distance)
    else:
        candidates = _filter_by_sketch(
            block_pairs.filter("_left_id != _right_id"), max_distance
        ).union(_find_hash_collisions(unequal_among))
        where &= column(left_name) != column(right_name)
    pairs = candidates.join(_with_id(left, left_name, "_left_id"), "_left_id")
    return _verify_candidates(
        pairs, left.columns, right, left_name, right_name, max_distance, where
    )


class FuzzyIndex:
    """A persisted index of the left side of ``find_fuzzy_pairs`` that can be searched without shuffling it.

    If ``path`` already contains a complete index, it is reused and ``left`` is not evaluated.
    """

    def __init__(
        self,
        left: DataFrame,
        name: str,
        path: str,
        max_distance: int = 2,
        block_names: int = INDEX_BLOCK_NAMES,
    ):
        spark = left.sparkSession
        path = f"{path}/within-{max_distance}"
        self.name = name
        self.columns = left.columns
        self.edits = max_distance
        if not has_success_marker(spark, path):
            with temporary_tables(spark):
                replace_folder(
                    spark, path, partial(self._build, materialize(left), block_names)
                )
        self._rows = open_bucketed(spark, f"{path}/names", ["_left_id"])
        self._blocks = open_bucketed(spark, f"{path}/blocks", ["_block"])
        # Each level lists the blocks that are split further, with their common prefix and suffix lengths.
        level_paths = sorted(glob_paths(spark, f"{path}/level-*"))
        self._levels = [
            LookupTable(spark.read.parquet(level_path), "_block")
            for level_path in level_paths
        ]

    def rows(self) -> DataFrame:
        """Return the indexed rows."""
        return self._rows.rows().drop("_left_id")

    def search(self, right: DataFrame, name: str) -> DataFrame:
        """Match ``right`` against the indexed rows, with the same result as ``find_fuzzy_pairs``."""
        blocks_by_level = [
            _block_by_segment(_init_blocks(right, name, False), self.edits)
        ]
        for oversized in self._levels:
            members = materialize(
                oversized.join(blocks_by_level[-1], "inner")
                .drop("_cuttable")
                .distinct()
            )
            blocks_by_level.append(_block_by_segment(members, self.edits))
        probes = _select_side(reduce(DataFrame.unionByName, blocks_by_level), "_right_")
        candidates = self._rows.join(
            self._blocks.join(probes, partial(_filter_by_sketch, edits=self.edits))
        )
        return _verify_candidates(
            candidates, self.columns, right, self.name, name, self.edits
        )

    def _build(self, left: DataFrame, block_names: int, path: str) -> None:
        names = _init_blocks(left, self.name, True)
        leaf_blocks = []
        while True:
            blocks = _block_by_segment(names, self.edits)
            sizes = _estimate_block_sizes(
                names, partial(_block_by_segment, edits=self.edits)
            )
            oversized = LookupTable(
                sizes.filter(f"_cuttable AND n_left > {block_names}").select("_block"),
                "_block",
            )
            if not oversized.n_rows:
                break
            leaf_blocks.append(oversized.join(blocks, "anti"))
            members = materialize(
                oversized.join(blocks, "semi").drop("_cuttable").distinct()
            )
            affixes = write_table(
                _estimate_common_affixes(members).drop("n_names"),
                f"{path}/level-{len(leaf_blocks):04}",
            )
            names = LookupTable(affixes, "_block").join(members, "inner")
        members = _select_side(reduce(DataFrame.union, leaf_blocks, blocks), "_left_")
        tables = {
            "blocks": (members, ["_block"]),
            "names": (_with_id(left, self.name, "_left_id"), ["_left_id"]),
        }
        writes = {
            name: partial(store_bucketed, *table, f"{path}/{name}")
            for name, table in tables.items()
        }
        run_concurrently(left.sparkSession, writes)
        write_success_marker(left.sparkSession, path)


def _filter_by_sketch(met: DataFrame, edits: int) -> DataFrame:
    return (
        met.filter(sketches_within("_left_", "_right_", edits))
        .select("_left_id", "_right_id")
        .distinct()
    )


def _find_hash_collisions(names: DataFrame) -> DataFrame:
    """Return an (id, id) pair for each hash shared by more than one of the distinct ``names``."""
    collisions = (
        names.groupBy(_name_id(*names.columns).alias("_left_id"))
        .count()
        .filter("count > 1")
    )
    return collisions.selectExpr("_left_id", "_left_id AS _right_id")


def _with_id(df: DataFrame, name: str, key: str) -> DataFrame:
    return df.withColumn(key, _name_id(name))


def _verify_candidates(
    pairs: DataFrame,
    left_columns: list[str],
    right: DataFrame,
    left_name: str,
    right_name: str,
    edits: int,
    where: Column | None = None,
) -> DataFrame:
    """Filter candidates by exact edit distance. All names sharing a hash are checked, so collisions only cost time."""
    pairs = pairs.join(_with_id(right, right_name, "_right_id"), "_right_id")
    pairs = (pairs if where is None else pairs.filter(where)).selectExpr(
        *map(quoted, left_columns + right.columns)
    )
    # Wrapping the distance in explode stops the optimizer from evaluating it again for the filter.
    distance = F.explode(
        F.array(osa_distance(column(left_name), column(right_name), edits))
    )
    return pairs.withColumn("distance", distance).filter("distance IS NOT NULL")


def _name_id(name: str) -> Column:
    return F.xxhash64(column(name))


def _init_blocks(df: DataFrame, name: str, is_left: bool) -> DataFrame:
    """Assign all non-null names to a single root block.

    ``_rest`` is the text left to split; ``_head`` and ``_tail`` are its common prefix and suffix lengths.
    """
    return (
        df.filter(column(name).isNotNull())
        .select(
            _name_id(name).alias("_id"),
            edit_sketch(column(name)).alias("_sketch"),
            column(name).alias("_rest"),
        )
        .selectExpr(
            "*", f"{is_left} AS _is_left", "0L AS _block", "0 AS _head", "0 AS _tail"
        )
    )


def _select_side(blocks: DataFrame, prefix: str) -> DataFrame:
    # Without coalesce, the join would infer a not-null filter that computes the sketch a second time.
    sketch_exprs = [
        f"coalesce(_sketch.{field}, 0) AS {prefix}{field}" for field in SKETCH_FIELDS
    ]
    return blocks.selectExpr("_block", f"_id AS {prefix}id", *sketch_exprs)


def _iter_block_levels(
    names: DataFrame, edits: int, budget: int
) -> Iterator[tuple[DataFrame, DataFrame | None]]:
    """Assign names to blocks, then split oversized blocks until none can be split further.

    For each level, yields the members of its leaf blocks and the sizes of the leaf blocks that are still oversized.
    Names in such a block differ by only a few characters, so it also has many true matches and is handled by a
    tiled skew join.
    """
    letter_counts = _count_letters(names)
    segment_fn = partial(_block_by_segment, edits=edits)
    is_large = SIZE_SAMPLE * sum(letter_counts.values()) >= PROJECTED_LETTERS
    if is_large:
        projections = build_covering_projections(letter_counts, edits)
        blocking_fn = partial(_block_by_projection, projections=projections)
        sample_counts = (
            _sample_names(names)
            .selectExpr("count_if(_is_left)", "count_if(NOT _is_left)")
            .first()
        )
        blocks = _prefilter_larger_side(
            blocking_fn(names),
            *(SIZE_SAMPLE * len(projections) * n_names for n_names in sample_counts),
        )
    else:
        blocking_fn = segment_fn
        blocks = segment_fn(names)
    while True:
        oversized = _estimate_block_sizes(names, blocking_fn).filter(f"work > {budget}")
        if oversized.isEmpty():
            yield blocks, None
            return
        oversized = materialize(oversized)
        skewed_sizes = to_key_sizes(
            oversized.filter("NOT _cuttable"), ["_block"], "n_left", "n_right"
        )
        to_split = oversized.filter("_cuttable").selectExpr(
            "_block", "n_left + n_right AS n_names"
        )
        n_to_split = to_split.count()
        use_broadcast = n_to_split <= BROADCAST_BLOCKS
        yield _join_blocks(blocks, to_split, "anti", use_broadcast), skewed_sizes
        if not n_to_split:
            return
        # Shifts within a run of one character produce identical rows. Deduplicate so they do not multiply per level.
        members = materialize(
            _join_blocks(blocks, to_split, "semi", use_broadcast)
            .drop("_cuttable")
            .distinct()
        )
        names = _join_blocks(
            members,
            materialize(_estimate_common_affixes(members)),
            "inner",
            use_broadcast,
        )
        blocking_fn = segment_fn
        blocks = segment_fn(names)


def _prefilter_larger_side(blocks: DataFrame, n_left: int, n_right: int) -> DataFrame:
    """Prune the larger side with a Bloom filter of the smaller side's block keys. The sizes affect only performance."""
    n_smaller, n_larger = sorted((n_left, n_right))
    if 3 * n_smaller >= 2 * n_larger or n_smaller > 32 * FILTER_WORDS:
        return blocks
    is_smaller = F.col("_is_left") == (n_left < n_right)
    word_index = F.pmod(
        F.shiftright(F.xxhash64("_block"), 18),
        F.lit(min(n_smaller // 8 + 64, FILTER_WORDS)),
    )
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(xxhash64(_block), {bit_offset}) & 63))"
            for bit_offset in (0, 6, 12)
        )
    )
    bloom_filter = materialize(
        blocks.filter(is_smaller)
        .groupBy(word_index.alias("_word"))
        .agg(F.bit_or(mask).alias("_bits"))
    )
    might_contain = (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.col("_bits")) == mask
    )
    return blocks.filter(is_smaller).union(
        blocks.filter(~is_smaller).join(
            F.broadcast(bloom_filter), might_contain, "semi"
        )
    )


def _count_letters(names: DataFrame) -> dict[int, int]:
    letters = _sample_names(names).selectExpr("explode(split(_rest, '')) AS letter")
    return dict(
        letters.groupBy(F.expr(f"pmod(ascii(letter), {ALPHABET_SIZE})"))
        .count()
        .collect()
    )


def _block_by_projection(names: DataFrame, projections: np.ndarray) -> DataFrame:
    """Return one row per name and projection, using the projection key as the block key."""
    keyed = names.drop("_block", "_head", "_tail").withColumn(
        "_keys", projection_keys(F.col("_rest"), projections)
    )
    # A plain explode would infer a non-empty filter that computes the keys a second time.
    return keyed.selectExpr(
        "*", "explode_outer(_keys) AS _block", "true AS _cuttable"
    ).drop("_keys")


def _block_by_segment(names: DataFrame, edits: int) -> DataFrame:
    """Return one row per name and segment, blocked on that segment and with the segment removed from ``_rest``.

    A left name is segmented once. A right name is segmented in every way a matching left name could have been. Text
    too short to segment gets stride 0, and its blocks are not ``_cuttable``. It is blocked on its deletion variants
    or, if only the substring between the common prefix and suffix is short, assigned to a single catch-all block.
    """
    core_length = "_rest_length - _head - _tail"
    length_tolerance = f"if(_is_left, 0, {edits})"
    min_stride, max_stride = (
        _stride(f"int(({core_length} {sign} {length_tolerance} + 1) DIV {edits + 1})")
        for sign in "-+"
    )
    is_short = f"_stride = 0 AND _head + _tail = 0 AND {edits} <= {MAX_VARIANT_EDITS}"
    variant_chars = (
        f"if(getbit(_shift, {pos}) = 1, '', substr(_rest, {pos + 1}, 1))"
        for pos in range(3 * MAX_VARIANT_EDITS)
    )
    positions = f"""
        CASE WHEN {is_short} THEN {_deletion_positions_sql(edits)}
             WHEN _stride = 0 THEN {_segment_positions_sql(0, shifted=False)}
             WHEN _is_left THEN {_segment_positions_sql(edits, shifted=False)}
             ELSE {_segment_positions_sql(edits, shifted=True)} END"""
    affix_length = "if(_from_end, _tail, _head)"
    offset = f"if(_index = 0, 0, {affix_length} + _index * _stride + _shift)"
    size = f"CASE WHEN _stride = 0 THEN 0 WHEN _index = 0 THEN {affix_length} + _stride - 1 ELSE _stride - 1 END"
    start = "1 + if(_from_end, _rest_length - _offset - _size, _offset)"
    segment = f"if({is_short}, concat({', '.join(variant_chars)}), substr(_rest, {start}, _size))"
    passthrough_cols = [
        quoted(name)
        for name in names.columns
        if name not in ("_block", "_rest", "_head", "_tail")
    ]
    return (
        names.selectExpr("*", "length(_rest) AS _rest_length")
        .selectExpr("*", f"explode(sequence({min_stride}, {max_stride})) AS _stride")
        .filter(f"_stride = {_stride('_stride')}")
        .selectExpr("*", f"inline({positions}) AS (_from_end, _index, _shift)")
        .selectExpr("*", f"{offset} AS _offset", f"{size} AS _size")
        .filter(
            f"if({is_short}, shiftright(_shift, _rest_length) = 0, _offset + _size <= _rest_length)"
        )
        .selectExpr(
            *passthrough_cols,
            f"xxhash64(_block, _stride, _from_end, _index, {segment}) AS _block",
            f"overlay(_rest, '', {start}, _size) AS _rest",
            "_stride > 0 AS _cuttable",
        )
    )


def _stride(width: str) -> str:
    """Build SQL for the stride (segment length plus the one-character gap) that fits in ``width``.

    Long strides are rounded down, so fewer segmentations are needed to match names of other lengths.
    """
    return f"if({width} < 2, 0, {width} & CASE WHEN {width} < 8 THEN -1 WHEN {width} < 16 THEN -2 ELSE -4 END)"


def _segment_positions_sql(edits: int, shifted: bool) -> str:
    """Build SQL for an array of segment positions, each a (from_end, index, shift) struct.

    Segments are indexed from the nearer end of the string. At least one unchanged segment has no more edits between
    it and that end than there are segments in between, which bounds its shift in a matching name.
    """
    positions = []
    for segment in range(edits + 1):
        index = min(segment, edits - segment)
        shifts = range(-index, index + 1) if shifted else [0]
        positions += [
            f"struct({index < segment}, {index}, {shift})" for shift in shifts
        ]
    return f"array({', '.join(positions)})"


def _deletion_positions_sql(edits: int) -> str:
    """Build the equivalent of ``_segment_positions_sql`` for short strings of at most ``3 * edits`` characters.

    The shift field holds a bitmask of the deleted positions.
    """
    edits = min(edits, MAX_VARIANT_EDITS)
    deletion_sets = (
        deleted
        for count in range(edits + 1)
        for deleted in combinations(range(3 * edits), count)
    )
    return f"array({', '.join(f'struct(false, 0, {sum(1 << pos for pos in deleted)})' for deleted in deletion_sets)})"


def _sample_names(names: DataFrame) -> DataFrame:
    return names.filter(f"pmod(xxhash64(_is_left, _rest), {SIZE_SAMPLE}) = 0")


def _estimate_block_sizes(
    names: DataFrame, blocking_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Estimate each block's row and comparison counts from a sample. Estimation errors affect only performance."""
    counts = (
        blocking_fn(_sample_names(names))
        .groupBy("_block", "_cuttable")
        .agg(
            F.expr(f"{SIZE_SAMPLE} * count_if(_is_left) AS n_left"),
            F.expr(f"{SIZE_SAMPLE} * count_if(NOT _is_left) AS n_right"),
        )
    )
    return counts.selectExpr(
        "*", "double(greatest(n_left, 1)) * greatest(n_right, 1) AS work"
    )


def _estimate_common_affixes(members: DataFrame) -> DataFrame:
    """Estimate each block's common prefix and suffix lengths from two pseudo-randomly sampled members.

    The resulting pairs are correct for any estimate. An unrepresentative sample only weakens the next split.
    """
    sample_key = F.xxhash64("_block", "_rest")
    samples = members.groupBy("_block").agg(
        F.min_by("_rest", sample_key).alias("a"),
        F.max_by("_rest", sample_key).alias("b"),
        F.count("*").alias("n_names"),
    )
    a, b = F.col("a"), F.col("b")
    suffix_length = F.least(
        common_suffix_length(a, b), F.expr("least(length(a), length(b)) - _head")
    )
    return (
        samples.withColumn("_head", common_prefix_length(a, b))
        .withColumn("_tail", suffix_length)
        .drop("a", "b")
    )


def _join_blocks(
    names: DataFrame, blocks: DataFrame, how: str, use_broadcast: bool
) -> DataFrame:
    """Join names to oversized blocks of ``n_names`` members each, without shuffling a whole block to one task."""
    lookup = blocks.drop("n_names")
    if use_broadcast:
        return names.join(F.broadcast(lookup), "_block", how)
    return skew_join(
        names, lookup, "_block", how, to_key_sizes(blocks, ["_block"], "n_names")
    )
