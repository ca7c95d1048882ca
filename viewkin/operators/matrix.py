"""The sparse customer-product matrix and its product co-occurrence counts.

A basket of `d` products contributes to `d(d-1)/2` pairs, and an exact model holds all of them. To
keep a crawler's basket from landing in a single task, large baskets are hashed into blocks of bounded
size. Each pair of blocks forms a tile, and tiles are shuffled independently. Pairs of the most popular
products repeat often, so they are aggregated map-side. Other pairs rarely repeat, so they are shuffled
as adjacency lists ("fans": a product and an array of its partners in one tile), partitioned by product.
When all pairs of a clustered matrix are needed, they are aggregated and shuffled as `PackedPairs`.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewkin.functions.hashing import uniform_hash
from viewkin.operators.interactions import (
    deduplicate_by_customer,
    distinct_interactions,
)
from viewkin.operators.joins import (
    grid_join,
    estimate_hot_keys,
    lookup_join,
    lookup_join_pairs,
)
from viewkin.operators.packing import PackedPairs
from viewkin.operators.ranking import add_row_numbers, top_k
from viewkin.session import (
    BLOCK_SIZE,
    GIANT_BASKET_SIZE,
    TASK_ROWS,
    get_default_num_partitions,
    get_num_partitions_for_rows,
)
from viewkin.sources.scratch import Measured, materialize, materialize_with_stats

# Each giant basket takes one bit in a product's bitmask, so only this many of the largest are considered.
MAX_GIANTS = 1024

# Ids in adjacency lists are shifted to end below this value, so twice as many popular products fit in a smallint.
SHORT_IDS = 1 << 15

# Fraction of the cells sampled to estimate the number of pairs.
SIZING_SAMPLE = 1 / 16


@dataclass(frozen=True)
class ViewMatrix:
    """Deduplicated interactions, materialized and indexed for pair generation.

    Attributes:
        cells: Unique `(customer, product)` rows, with any value columns.
        products: `(product, n, j)`: the customer count, and a consecutive id from 0 in order of
            `(n, product)`. Pairs are shuffled as ids, so key length does not affect shuffle size.
        large_baskets: `(customer, size)` of the baskets to split into blocks; sizes are estimates.
        clustered: Whether cells are co-located by customer, so that baskets can be packed before a shuffle.
    """

    cells: DataFrame
    products: Measured
    large_baskets: Measured
    clustered: bool = False

    @classmethod
    def of(
        cls, interactions: "DataFrame | ViewMatrix", stored: bool = False
    ) -> "ViewMatrix":
        """Build a binary matrix from raw interactions. With `stored`, use extra scans to reduce shuffling."""
        if isinstance(interactions, ViewMatrix):
            return interactions
        if stored:
            return replace(
                cls.from_cells(materialize(deduplicate_by_customer(interactions))),
                clustered=True,
            )
        return cls.from_cells(materialize(distinct_interactions(interactions)))

    @classmethod
    def from_cells(cls, cells: DataFrame, **product_aggs: str) -> "ViewMatrix":
        """Build a matrix from cells that are distinct and cheap to scan, with optional per-product aggregates."""
        agg_exprs = [
            F.expr(f"{sql} AS {name}")
            for name, sql in {"n": "count(*)", **product_aggs}.items()
        ]
        products = add_row_numbers(
            cells.groupBy("product").agg(*agg_exprs), ["n", "product"], "j"
        )
        large_baskets = estimate_hot_keys(
            cells, ["customer"], BLOCK_SIZE.of(cells.sparkSession)
        )
        return cls(
            cells,
            products,
            materialize_with_stats(large_baskets, largest="coalesce(max(size), 0)"),
        )

    def numbered_cells(self) -> DataFrame:
        """Return the cells joined to their product's id `j` and customer count `n`."""
        return lookup_join(
            self.cells, self.products.select("product", "j", "n"), "product"
        )

    def cells_by_basket(self) -> DataFrame:
        """Return the `numbered_cells` partitioned by basket, or by block for large baskets."""
        return self._cells_in_blocks().repartition(
            get_default_num_partitions(self.cells.sparkSession), "customer", "block"
        )

    def blocks(self) -> DataFrame:
        """Return `(customer, members, whole)`: sorted product ids per block, and whether it is the whole basket."""
        members = F.expr("sort_array(collect_list(j)) AS members")
        grouped = (
            self.cells_by_basket().groupBy("customer", "block", "blocks").agg(members)
        )
        return grouped.selectExpr("customer", "members", "blocks = 1 AS whole")

    def pairs(self, value: str | None = None) -> DataFrame:
        """Return one `(j1 < j2, rarer)` row per customer and product pair. Aggregate the result immediately.

        `rarer` is a lower bound on the number of products in the basket that, based on this basket
        alone, would be a better neighbour for either product than the other one. With `value`, the
        rows also include that column of both cells, as `x` for `j1` and `y` for `j2`.
        """
        if not value:
            return self._unfolded(self._fans(), "partners")
        exploded = self._tiles(value).selectExpr("*", "posexplode(own) AS (i, a)")
        paired = exploded.selectExpr(
            "*",
            "posexplode(if(diagonal, slice(own, i + 2, size(own)), others)) AS (k, b)",
        )
        columns = [
            "least(a, b) AS j1",
            "greatest(a, b) AS j2",
            "if(diagonal, i, least(i, k)) AS rarer",
        ]
        value_a = "own_values[i]"
        value_b = "if(diagonal, own_values[i + 1 + k], others_values[k])"
        return paired.selectExpr(
            *columns,
            f"if(a < b, {value_a}, {value_b}) AS x",
            f"if(a < b, {value_b}, {value_a}) AS y",
        )

    def shared_counts(self, min_shared: int = 1) -> DataFrame:
        """Return co-occurrence counts `(j1, j2, co)` for all pairs with at least `min_shared` shared customers."""
        if self.clustered and min_shared == 1:
            spark = self.cells.sparkSession
            packed = PackedPairs(
                self.products.rows,
                get_num_partitions_for_rows(spark, self._estimated_pairs()),
                TASK_ROWS.of(spark),
            )
            return packed.counted(self._tiles(None), self._shift)
        giant_index = _GiantBasketIndex(self, best=0, at_most=min_shared - 1)
        return giant_index.add_to(giant_index.rest._counts().drop("rarer")).where(
            f"co >= {min_shared}"
        )

    def contending_counts(self, k: int) -> DataFrame:
        """Return `(j1, j2, co)`, pruning pairs that cannot be in either product's top `k`."""
        giant_index = _GiantBasketIndex(self, best=k)
        counts = giant_index.rest._counts(giant_index.contenders())
        # With one shared customer the score depends only on rarity, so the basket's rarest products rank higher.
        return giant_index.add_to(counts).where(f"co > 1 OR rarer < {k}").drop("rarer")

    def describe(self, pairs: DataFrame) -> DataFrame:
        """Enrich `(j1, j2)` rows with product names `p1`, `p2`, counts `n1`, `n2` and any other aggregates."""
        product_columns = [
            column for column in self.products.df.columns if column != "product"
        ]
        return lookup_join_pairs(
            pairs, self.products.select("product AS p", *product_columns), "j"
        )

    def _counts(self, extra_pairs: DataFrame | None = None) -> DataFrame:
        """Aggregate `pairs` into `(j1, j2, co, rarer)`. Any `extra_pairs` always get a row, with `rarer` -1."""
        spark = self.cells.sparkSession
        pairs = self.pairs()
        adjacency_lists = self._fans()
        count_sql = "count(*)"
        if extra_pairs is not None:
            pairs, count_sql = (
                pairs.union(extra_pairs.selectExpr("j1", "j2", "-1")),
                "count_if(rarer >= 0)",
            )
            adjacency_lists = adjacency_lists.union(
                extra_pairs.selectExpr("j1", f"array(int(j2 + {self._shift}))", "-1")
            )

        def aggregate_pairs(df: DataFrame) -> DataFrame:
            return df.groupBy("j1", "j2").agg(
                F.expr(f"{count_sql} AS co"), F.expr("min(rarer) AS rarer")
            )

        # A product outside the BLOCK_SIZE most popular holds too small a share of the cells to skew its partition.
        min_popular_id = self.products.rows - BLOCK_SIZE.of(spark)
        if min_popular_id <= 0:
            return aggregate_pairs(pairs)
        fits_smallint = f"j1 + {self._shift} >= {-SHORT_IDS}"
        packed = adjacency_lists.where(f"j1 < {min_popular_id}").selectExpr(
            "j1",
            "rarer",
            f"if({fits_smallint}, CAST(partners AS array<smallint>), NULL) AS short",
            f"if({fits_smallint}, NULL, partners) AS wide",
        )
        by_product = packed.repartition(
            get_num_partitions_for_rows(spark, self._estimated_pairs()), "j1"
        )
        rare_pairs = self._unfolded(
            by_product, "coalesce(wide, CAST(short AS array<int>))"
        )
        return aggregate_pairs(rare_pairs).union(
            aggregate_pairs(pairs.where(f"j1 >= {min_popular_id}"))
        )

    def _estimated_pairs(self) -> float:
        sampled_sizes = (
            self.cells.where(uniform_hash("customer", "product") < SIZING_SAMPLE)
            .groupBy("customer")
            .count()
        )
        return (
            sampled_sizes.selectExpr("nvl(sum(count * (count - 1) / 2), 0)").first()[0]
            / SIZING_SAMPLE**2
        )

    @property
    def _shift(self) -> int:
        return SHORT_IDS - self.products.rows

    def _fans(self) -> DataFrame:
        """Return adjacency lists `(j1, partners, rarer)`: each product's higher-id partners in a tile, as shifted ids."""
        mirrored = self._tiles(None).selectExpr(
            "diagonal", "stack(2, own, others, others, own) AS (own, others)"
        )
        merged = mirrored.selectExpr(
            "*", "if(diagonal, NULL, sort_array(concat(own, others))) AS tile"
        )
        exploded = merged.selectExpr("*", "posexplode(own) AS (i, a)")
        ranked = exploded.selectExpr(
            "*", "if(diagonal, i, int(array_position(tile, a)) - 1) AS rarer"
        )
        partners_sql = "if(diagonal, slice(own, i + 2, size(own)), slice(others, rarer - i + 1, size(others)))"
        with_partners = ranked.where(
            "a < if(diagonal, try_element_at(own, -1), try_element_at(others, -1))"
        )
        return with_partners.selectExpr(
            f"bigint(a) - {self._shift} AS j1", f"{partners_sql} AS partners", "rarer"
        )

    def _unfolded(self, adjacency_lists: DataFrame, partners_sql: str) -> DataFrame:
        exploded = adjacency_lists.selectExpr(
            "j1", f"explode({partners_sql}) AS partner", "rarer"
        )
        return exploded.selectExpr(
            "j1", f"bigint(partner) - {self._shift} AS j2", "rarer"
        )

    def _cells_in_blocks(self) -> DataFrame:
        block_size = BLOCK_SIZE.of(self.cells.sparkSession)
        with_sizes = lookup_join(
            self.numbered_cells(), self.large_baskets, "customer", "left"
        )
        with_block_counts = with_sizes.selectExpr(
            "*", f"coalesce(int(ceil(size / {block_size})), 1) AS blocks"
        )
        return with_block_counts.selectExpr("*", "pmod(hash(j), blocks) AS block")

    def _tiles(self, value: str | None) -> DataFrame:
        """Return the sorted ids of each pair of blocks in a basket, or of a single block in a `diagonal` tile.

        Without `value`, the ids are shifted. With it, they are unshifted and come with parallel arrays of values.
        """
        member_sql = (
            f"named_struct('j', j, 'value', {value})"
            if value
            else f"int(j + {self._shift})"
        )
        replicated = self._cells_in_blocks().selectExpr(
            "customer",
            f"{member_sql} AS member",
            "block",
            "explode(sequence(0, blocks - 1)) AS partner",
        )
        tile_members = replicated.selectExpr(
            "customer",
            "least(block, partner) AS low",
            "greatest(block, partner) AS high",
            "block <= partner AS is_low",
            "member",
        )
        tile_keys = ["customer", "low", "high"]
        if not self.clustered:
            tile_members = tile_members.repartition(
                get_default_num_partitions(self.cells.sparkSession), *tile_keys
            )
        tiles = tile_members.groupBy(*tile_keys).agg(
            F.expr("sort_array(collect_list(member) FILTER (WHERE is_low)) AS own"),
            F.expr(
                "sort_array(collect_list(member) FILTER (WHERE NOT is_low)) AS others"
            ),
        )
        if not value:
            return tiles.selectExpr("low = high AS diagonal", "own", "others")
        # Primitive arrays are much cheaper to slice than arrays of structs.
        unzipped = [
            "own.j own",
            "others.j others",
            "own.value own_values",
            "others.value others_values",
        ]
        return tiles.selectExpr("low = high AS diagonal", *unzipped)


class _GiantBasketIndex:
    """A bitmap index that counts co-occurrences in the largest baskets exactly, without enumerating their pairs.

    Each product gets a bitmask of the giant baskets that contain it, so the bitwise AND of two masks
    gives their shared giant baskets. A pair that needs more shared customers than there are giant
    baskets must also occur in the `rest` of the matrix, where it is found as usual.

    For top-k lists (k = `best`), each product is instead paired with k products of every overlapping mask.
    Crawlers of whole catalogues or sections produce few distinct masks, but each unrelated basket can double
    the number. The number of indexed baskets is therefore chosen to maximize the pairs saved.
    """

    def __init__(self, matrix: ViewMatrix, best: int, at_most: int = MAX_GIANTS):
        self.rest = matrix
        self._best = best
        self._count = 0
        threshold = GIANT_BASKET_SIZE.of(matrix.cells.sparkSession)
        if at_most < 1 or matrix.large_baskets.totals["largest"] <= threshold:
            return
        giant_baskets = matrix.large_baskets.df.where(f"size > {threshold}").orderBy(
            F.desc("size"), "customer"
        )
        candidates = giant_baskets.limit(min(at_most, MAX_GIANTS))
        sorted_candidates = candidates.selectExpr(
            "sort_array(collect_list(struct(-size, customer))) AS giants"
        )
        bit_positions = materialize_with_stats(
            sorted_candidates.selectExpr(
                "posexplode(giants.customer) AS (bit, customer)"
            )
        )
        members = lookup_join(matrix.numbered_cells(), bit_positions, "customer")
        self._members = materialize(
            members.groupBy("j").agg(F.expr("sort_array(collect_list(bit)) AS bits"))
        )
        self._count = (
            self._most_saving_count(bit_positions.rows) if best else bit_positions.rows
        )
        if self._count:
            word_exprs = (
                f"aggregate(bits, 0L, (w, b) -> w | if(b DIV 64 = {i}, 1L << b, 0))"
                for i in self._words()
            )
            self._masks = materialize_with_stats(
                self._members_of(self._count).selectExpr(
                    "j", f"array({', '.join(word_exprs)}) AS mask"
                )
            )
            indexed_baskets = bit_positions.where(f"bit < {self._count}")
            self.rest = replace(
                matrix,
                cells=lookup_join(
                    matrix.cells, indexed_baskets, "customer", "left_anti"
                ),
            )

    def contenders(self) -> DataFrame | None:
        """Return candidate pairs `(j1, j2)` that could be in a product's top k even if they share only giant baskets.

        Among products with the same mask, the rarest score highest against any other product.
        """
        if not self._count:
            return None
        members = self._members_of(self._count)
        rarest = top_k(members, "bits", ["j"], self._best)
        masks = materialize(
            rarest.groupBy("bits").agg(F.collect_list("j").alias("rarest"))
        )
        by_bit = masks.selectExpr("explode(bits) AS bit", "array_min(rarest) AS mask")
        overlapping_masks = (
            grid_join(by_bit, by_bit.withColumnRenamed("mask", "other"), "bit")
            .select("mask", "other")
            .distinct()
        )
        partners = lookup_join(
            overlapping_masks,
            masks.selectExpr("array_min(rarest) AS other", "explode(rarest) AS b"),
            "other",
        )
        product_masks = lookup_join(
            members, masks.selectExpr("bits", "array_min(rarest) AS mask"), "bits"
        ).select("mask", "j")
        candidate_pairs = grid_join(
            product_masks, materialize(partners.select("mask", "b")), "mask"
        ).where("j != b")
        return materialize(
            candidate_pairs.selectExpr("least(j, b) AS j1", "greatest(j, b) AS j2")
        )

    def add_to(self, counts: DataFrame) -> DataFrame:
        """Increment `co` by the number of giant baskets that each pair shares."""
        if not self._count:
            return counts
        shared_count_sql = " + ".join(
            f"bit_count(mask1[{i}] & mask2[{i}])" for i in self._words()
        )
        total = F.expr(f"co + coalesce({shared_count_sql}, 0)")
        return (
            lookup_join_pairs(counts, self._masks, "j", "left")
            .withColumn("co", total)
            .drop("mask1", "mask2")
        )

    def _words(self) -> range:
        return range((self._count + 63) // 64)

    def _members_of(self, count: int) -> DataFrame:
        return self._members.where(f"bits[0] < {count}").selectExpr(
            "j", f"filter(bits, b -> b < {count}) AS bits"
        )

    def _most_saving_count(self, num_candidates: int) -> int:
        counts = sorted(
            {
                num_candidates,
                *(2**power for power in range(num_candidates.bit_length())),
            }
        )
        members_by_count = self._members.withColumn(
            "giants", F.explode(F.lit(counts))
        ).where("bits[0] < giants")
        distinct_masks = F.expr(
            "count(DISTINCT xxhash64(filter(bits, b -> b < giants)))"
        )
        mask_counts = dict(
            members_by_count.groupBy("giants").agg(distinct_masks).collect()
        )
        basket_sizes = [
            size
            for _, size in sorted(
                self._members.select(F.explode("bits")).groupBy("col").count().collect()
            )
        ]

        def estimate_saved_pairs(count: int) -> float:
            return sum(
                size * (size / 2 - min(size, self._best * mask_counts[count]))
                for size in basket_sizes[:count]
            )

        return max([0, *counts], key=estimate_saved_pairs)
