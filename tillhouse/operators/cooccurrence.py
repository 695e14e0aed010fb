"""Exact co-occurrence counts of members in groups, e.g. products per basket or customers per order.

A self-join is quadratic in the group size, so only groups of bounded size are joined directly.
Large groups are handled by prefix filtering (Chaudhuri, Ganti and Kaushik, 2006): two members that
share at least k groups also share one that is not among the k - 1 largest of either. Each member's
largest groups are therefore skipped during candidate generation and only looked up afterwards to
complete the counts. No pair is lost, and an order or account that contains nearly every product
adds linear rather than quadratic work.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from tillhouse.operators.joins import all_not_null, broadcast_if_small, lookup
from tillhouse.runtime import checkpoint, checkpoint_with_metrics

LARGE_GROUP_SIZE = 256

# Large groups are bucketed into size tiers. Each tier's upper bound is this multiple of the last.
_TIER_RATIO = 16

# Up to this rank, Spark selects each member's largest groups before the shuffle. Skipping fewer
# groups than allowed still gives exact results.
_MAX_SKIPPED_GROUPS = 999


class Memberships:
    """Checkpointed, distinct, non-null (group, member) pairs for groups of at least `min_size`.

    `rows` contains `group`, `member` and the group's `size`. `members` contains each `member` with
    its group count (`n_groups`), its large group count (`n_large`) and its `weight`: the number of
    other members, summed over all its groups.
    """

    def __init__(
        self,
        rows: DataFrame,
        group: str,
        member: str,
        min_size: int = 1,
        large: int = LARGE_GROUP_SIZE,
    ):
        self._block = large
        self._is_large = col("size") > large
        self._tier = when(
            self._is_large, expr(f"ceil(log({_TIER_RATIO}, size / {large}))")
        )
        pairs = (
            rows.filter(all_not_null(group, member))
            .select(group, member)
            .toDF("group", "member")
        )
        pairs = pairs.distinct()
        group_sizes = pairs.groupBy("group").agg(
            expr("count(*) size"), expr("min(member) head")
        )
        pairs_with_size, metrics = checkpoint_with_metrics(
            lookup(
                pairs, group_sizes.filter(f"size >= {min_size}"), ["group"], "inner"
            ),
            groups=count(when(col("member") == col("head"), 1)),
            in_large=count(when(self._is_large, 1)),
            tiers=collect_set(self._tier),
        )
        self.rows = pairs_with_size.drop("head")
        self.n_groups = metrics["groups"]
        self._n_in_large = metrics["in_large"]
        self._tiers = sorted(metrics["tiers"], reverse=True)
        self.members, metrics = checkpoint_with_metrics(
            self.rows.groupBy("member").agg(
                count("*").alias("n_groups"),
                count_if(self._is_large).alias("n_large"),
                F.sum(col("size") - 1).alias("weight"),
            ),
            members=count("*"),
            alone=count(when(col("weight") == 0, 1)),
            weight=F.sum(col("weight").cast("double")),
        )
        self.n_members = metrics["members"]
        self.n_alone = metrics["alone"]
        self.total_weight = metrics["weight"]

    def per_member(
        self, rows: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join `rows` on `member` to a numeric lookup table with at most one row per member."""
        return lookup(
            rows, broadcast_if_small(lookup_df, self.n_members), ["member"], how
        )

    def _in_large_groups(self, *column_names: str) -> DataFrame:
        """Return the (group, member) pairs of large groups, renamed to `column_names`."""
        rows = (
            self.rows.filter(self._is_large)
            .select("group", "member")
            .toDF(*column_names)
        )
        return broadcast_if_small(rows, self._n_in_large)

    def _meetings(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Join `left` and `right` on `group`, suffixing their other columns with `_a` and `_b`.

        Large groups are salted to spread them over many tasks: right rows are hashed into blocks
        and left rows are replicated to every block.
        """
        n_blocks = expr(f"(size - 1) div {self._block} + 1")

        def salt_and_suffix(rows: DataFrame, salt: Column, suffix: str) -> DataFrame:
            renames = {
                name: f"{name}_{suffix}" for name in rows.columns if name != "group"
            }
            return (
                rows.filter("size > 1")
                .withColumn("block", salt)
                .withColumnsRenamed(renames)
            )

        all_salts = explode(sequence(lit(0), n_blocks - 1))
        member_salt = pmod(xxhash64("member"), n_blocks)
        return salt_and_suffix(left, all_salts, "a").join(
            salt_and_suffix(right, member_salt, "b"), ["group", "block"]
        )

    def small_group_edges(self, max_size: int) -> DataFrame:
        """Count `shared` groups of up to `max_size` per (`member`, `partner`), in both directions."""
        small_groups = self.rows.filter(col("size") <= max_size)
        pairs = self._meetings(small_groups, small_groups).filter(
            "member_a != member_b"
        )
        return (
            pairs.groupBy("member_a", "member_b")
            .count()
            .toDF("member", "partner", "shared")
        )

    def shared_groups(
        self, at_least: int = 1, similarity: Fraction = Fraction(0)
    ) -> DataFrame:
        """Return the pairs `member_a < member_b` whose `shared` group count is >= `at_least`.

        `similarity` sets a minimum Jaccard similarity between the two members' sets of groups.
        Each member's own group count is included as `n_groups_a` and `n_groups_b`.
        """
        numerator, denominator = similarity.as_integer_ratio()

        def meets_thresholds(shared: Column) -> Column:
            n_groups_sum = col("n_groups_a") + col("n_groups_b")
            return (shared >= at_least) & (
                shared * (numerator + denominator) >= n_groups_sum * numerator
            )

        eligible_members = self.members.filter(col("n_groups") >= at_least).drop(
            "weight"
        )
        eligible_rows = self.per_member(self.rows, eligible_members)
        if self._n_in_large:
            min_overlap = expr(
                f"greatest({at_least}, (n_groups * {numerator} + {denominator - 1}) div {denominator})"
            )
            eligible_rows = self._without_largest(eligible_rows, spare=min_overlap - 1)
        pair_columns = [
            f"{name}_{side}" for name in eligible_members.columns for side in "ab"
        ]
        counts = (
            self._meetings(eligible_rows, eligible_rows)
            .filter("member_a < member_b")
            .filter(meets_thresholds(least("n_groups_a", "n_groups_b")))
            .groupBy(*pair_columns)
            .agg(count_if(col("size_a") <= self._block).alias("shared"))
        )
        if self._n_in_large:
            candidates = counts.filter(
                meets_thresholds(col("shared") + least("n_large_a", "n_large_b"))
            )
            counts = self._adding_large_groups(candidates)
        return counts.filter(meets_thresholds(col("shared"))).drop(
            "n_large_a", "n_large_b"
        )

    def _without_largest(self, rows: DataFrame, spare: Column) -> DataFrame:
        """Drop each member's rows for up to `spare` of its large groups, largest first."""
        largest_first = Window.partitionBy("member").orderBy(desc("size"), "group")
        skipped = (
            rows.filter(self._is_large)
            .withColumn("rank", row_number().over(largest_first))
            .filter((col("rank") <= _MAX_SKIPPED_GROUPS) & (col("rank") <= spare))
            .select("group", "member")
        )
        return lookup(
            rows, broadcast_if_small(skipped, self._n_in_large), skipped.columns, "anti"
        )

    def _adding_large_groups(self, pairs: DataFrame) -> DataFrame:
        """Add each pair's common large groups to `shared`, probing from the member with fewer."""
        a_has_fewer = col("n_large_a") <= col("n_large_b")
        a, b = col("member_a"), col("member_b")
        probes = pairs.withColumns(
            {
                "one": when(a_has_fewer, a).otherwise(b),
                "two": when(a_has_fewer, b).otherwise(a),
            }
        )
        probes = lookup(probes, self._in_large_groups("group", "one"), ["one"])
        large_memberships = self._in_large_groups("group", "two").withColumn(
            "found", lit(1)
        )
        return (
            lookup(probes, large_memberships, ["group", "two"])
            .groupBy(*pairs.drop("shared").columns)
            .agg((F.max("shared") + count("found")).alias("shared"))
        )

    def partner_counts(self) -> DataFrame:
        """Return each `member` with `n_partners`, the number of others it shares a group with.

        Members of the same large groups have the same partners in them and form an equivalence
        class, so only one representative per class is joined and its count applies to the whole
        class. Tiers are processed from largest to smallest, which keeps smaller groups from
        fragmenting the classes of a very large one. Pairs seen in an earlier tier are not counted
        again.
        """
        counts = self.members.selectExpr("member", "0L AS n")
        previous_tiers: list[tuple[DataFrame, DataFrame]] = []

        def find_new_pairs(
            rows: DataFrame, condition: str, *extra_columns: str
        ) -> DataFrame:
            joined = self._meetings(rows, rows).filter(condition)
            pairs = joined.select("member_a", "member_b", *extra_columns).distinct()
            for representatives, seen_pairs in previous_tiers:
                for side in "ab":
                    mapping = representatives.toDF(f"member_{side}", f"head_{side}")
                    pairs = lookup(
                        pairs,
                        broadcast_if_small(mapping, self.n_members),
                        mapping.columns[:1],
                    )
                pairs = lookup(pairs, seen_pairs, seen_pairs.columns, "anti")
                pairs = pairs.drop(*seen_pairs.columns)
            return pairs

        for tier in self._tiers:
            classes = self._classes(self.rows.filter(self._tier >= tier))
            representatives = classes.filter("member = head").drop("head")
            rows = self.per_member(
                self.rows.filter(self._tier == tier), representatives
            )
            pairs, metrics = checkpoint_with_metrics(
                find_new_pairs(rows, "true", "n_b"), n=count("*")
            )
            class_counts = pairs.groupBy("member_a").agg(
                expr("sum(n_b - int(member_a = member_b))")
            )
            member_counts = lookup(
                classes.drop("n"), class_counts.toDF("head", "n"), ["head"], "inner"
            )
            counts = counts.union(member_counts.drop("head"))
            seen_pairs = broadcast_if_small(
                pairs.drop("n_b").toDF("head_a", "head_b"), metrics["n"]
            )
            previous_tiers.append((classes.drop("n"), seen_pairs))

        pairs = find_new_pairs(self.rows.filter(~self._is_large), "member_a < member_b")
        counts = counts.union(
            pairs.selectExpr("explode(array(member_a, member_b))", "1")
        )
        return counts.groupBy("member").agg(F.sum("n").alias("n_partners"))

    @staticmethod
    def _classes(rows: DataFrame) -> DataFrame:
        """Return each `member` with its equivalence class's representative (`head`) and size (`n`).

        Members are equivalent if they belong to exactly the same groups. Each set of groups is
        fingerprinted by two sums of 64-bit hashes, so it is never collected into a list.
        """
        hashes = {f"hash_{seed}": xxhash64(lit(seed), "group") for seed in range(2)}
        hash_sums = (
            F.sum(value.cast("decimal(20)")).alias(name)
            for name, value in hashes.items()
        )
        fingerprints = rows.groupBy("member").agg(*hash_sums)
        classes = fingerprints.groupBy(*hashes).agg(
            expr("min(member) head"), expr("count(*) n")
        )
        return checkpoint(
            lookup(fingerprints, classes, list(hashes), "inner").drop(*hashes)
        )
