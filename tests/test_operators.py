"""Tests for table operators against brute-force results, covering the small-table and large-table code paths."""

from collections import Counter, defaultdict
from itertools import accumulate, pairwise
from math import ceil
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from duebook.errors import SchemaMismatchError
from duebook.operators import lookups, mutations
from duebook.operators.bitmaps import (
    count_distinct_ids,
    find_duplicate_id_candidates,
    prefilter_by_bitmap,
)
from duebook.operators.components import connected_components
from duebook.operators.constraints import (
    count_missing_values,
    find_oversized_values,
    find_duplicate_keys,
)
from duebook.operators.lookups import (
    get_last_row_per_key,
    lookup_band,
    lookup_unique_match,
    prefilter_by_keys,
)
from duebook.operators.ordering import sort_for_output, number_rows, running_totals
from duebook.operators.sampling import stratified_sample
from duebook.operators.sequences import (
    find_consecutive_runs,
    explode_by_count,
    count_reversals,
)
from duebook.operators.skew import (
    find_hot_keys,
    lookup_join,
    find_hot_keys_batch,
    with_key_aggregates,
)
from duebook.sources.tables import create_literal_df
from tests.support import (
    create_large_scale_session,
    sort_nulls_last,
    plan_of,
    collect_sorted_rows,
)


def generate_skewed_rows(num_rows):
    """Generate (key, id, value) rows where key 7 and the null key each account for about a third."""
    rng = Random(num_rows)
    keys = (
        rng.choice([7, None, rng.randrange(num_rows // 3)]) for _ in range(num_rows)
    )
    return [
        (key, index, rng.choice([None, -3, 5, 80])) for index, key in enumerate(keys)
    ]


def create_df(spark, rows, schema="key long, id long, value long"):
    return create_literal_df(spark, rows, schema)


def group_by_key(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row[0]].append(row)
    return groups


def get_max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    partition_sizes = Counter(
        row[0] for row in df.select(F.spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


class TestHotKeys:
    def test_only_frequent_keys_are_hot(self, spark, large):
        assert (
            len(find_hot_keys(create_df(large, generate_skewed_rows(600)), "key")) == 2
        )
        assert find_hot_keys(create_df(large, generate_skewed_rows(600)), "id") == []
        assert find_hot_keys(create_df(spark, generate_skewed_rows(600)), "key") == []

    def test_sampling_detects_hot_key_in_large_table(self, spark):
        df = spark.range(3_000_000).select(
            F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
        )
        assert len(find_hot_keys(df, "key")) == 1

    def test_batch_detection_matches_per_key_detection(self, large):
        owners_df = create_df(
            large,
            [(index, min(index, 50)) for index in range(300)],
            "id long, owner long",
        )
        keys = ["key", "id", ["key", "value"], "owner"]
        batch_hot_keys = find_hot_keys_batch(
            create_df(large, generate_skewed_rows(600)), *keys, via=owners_df
        )
        assert list(map(len, batch_hot_keys)) == [
            2,
            0,
            0,
            1,
        ], "rows without an owner do not make null hot"
        assert batch_hot_keys == [
            find_hot_keys(
                create_df(large, generate_skewed_rows(600)), key, via=owners_df
            )
            for key in keys
        ]

    def test_detects_hot_key_via_lookup_table(self, large):
        df = create_df(large, [(index,) for index in range(100)], "id long")
        owners_df = create_df(
            large,
            [(index, min(index, 50)) for index in range(100)],
            "id long, owner long",
        )
        assert len(find_hot_keys(df, "owner", via=owners_df)) == 1

    @pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
    def test_lookup_join_matches_native_join(self, either, how):
        df = create_df(either, generate_skewed_rows(300) * 2)
        lookup_df = create_df(
            either,
            [(None, "none"), *((key, str(key)) for key in range(1, 99, 2))],
            "key int, label string",
        )
        assert collect_sorted_rows(
            lookup_join(df, lookup_df, "key", how)
        ) == collect_sorted_rows(df.join(lookup_df, "key", how))

    def test_lookup_join_rejects_full_outer_join(self, spark):
        with pytest.raises(ValueError, match="unmatched"):
            lookup_join(spark.range(1), spark.range(1), "id", "full")

    def test_key_aggregates_are_added_to_every_row(self, either):
        rows = generate_skewed_rows(300)
        result_df = with_key_aggregates(
            create_df(either, rows), "key", {"size": F.count("*"), "first": F.min("id")}
        )
        groups = group_by_key(rows)
        assert collect_sorted_rows(result_df) == sort_nulls_last(
            (*row, len(groups[row[0]]), groups[row[0]][0][1]) for row in rows
        )

    @pytest.mark.parametrize(
        "operator",
        [
            lambda df: lookup_join(df, df.groupBy("key").count(), "key"),
            lambda df: with_key_aggregates(df, "key", {"size": F.count("*")}),
            lambda df: running_totals(df, "key", ["value"], {"line": F.lit(1)}),
            lambda df: number_rows(df, ["key", "value"], "line"),
        ],
        ids=["lookup_join", "with_key_aggregates", "running_totals", "number_rows"],
    )
    def test_duplicate_rows_are_distributed_across_partitions(self, spark, operator):
        session = create_large_scale_session(spark, partitions=16)
        zero = F.shiftright("id", 20)
        duplicates_df = session.range(8000, numPartitions=32).select(
            zero.alias("key"), zero.alias("value")
        )
        assert get_max_partition_fraction(operator(duplicates_df)) < 0.4


class TestOrdering:
    def test_output_is_sorted_by_code_point_with_nulls_last(self, spark):
        names_df = create_df(
            spark, [("a",), (None,), ("Z",), ("𠮷",), ("Ａ",), (" z",)], "name string"
        )
        assert [row.name for row in sort_for_output(names_df, "name").collect()] == [
            " z",
            "Z",
            "a",
            "Ａ",
            "𠮷",
            None,
        ]

    @pytest.mark.parametrize("partitions", [1, 13])
    def test_row_numbers_follow_sort_order_regardless_of_partitioning(
        self, either, partitions
    ):
        rows = generate_skewed_rows(500) + [(7, 0, 0)] * 200
        numbered_df = number_rows(
            create_df(either, rows).repartition(partitions),
            ["key", "id", "value"],
            "line",
        )
        assert list(map(tuple, numbered_df.collect())) == [
            (row_number, *row)
            for row_number, row in enumerate(sort_nulls_last(rows), 1)
        ]

    def test_running_totals(self, either):
        rows = generate_skewed_rows(600)
        sum_columns = {"line": F.lit(1), "total": F.col("value")}
        expected = [
            (*row, row_number, total, len(group))
            for group in group_by_key(rows).values()
            for row_number, (row, total) in enumerate(
                zip(group, accumulate(value or 0 for *_, value in group)), 1
            )
        ]
        result_df = running_totals(
            create_df(either, rows[::-1]), "key", ["id"], sum_columns, size="size"
        )
        assert collect_sorted_rows(result_df) == sort_nulls_last(expected)


class TestLookups:
    def test_unique_lookup_requires_exactly_one_match(self, either):
        requests_df = create_df(either, [(1,), (1,), (2,), (3,), (None,)], "key long")
        lookup_df = create_df(
            either, [(1, 10), (2, 20), (2, 20), (None, 30)], "key long, value long"
        )
        assert collect_sorted_rows(
            lookup_unique_match(requests_df, lookup_df, "key", ["value"]),
            "key",
            "matches",
            "outcome",
            "value",
        ) == [
            (1, 1, "accepted", 10),
            (1, 1, "accepted", 10),
            (2, 2, "ambiguous", None),
            (3, 0, "not_found", None),
            (None, 0, "not_found", None),
        ]

    def test_code_list_is_broadcast_only_within_size_threshold(
        self, large, monkeypatch
    ):
        df = create_df(large, generate_skewed_rows(90))
        codes_df = create_df(large, [(7, "seven"), (8, None)], "key long, name string")
        broadcast_df = lookups.join_code_list(df, codes_df, "key", "left")
        monkeypatch.setattr(lookups, "MAX_CODE_LIST_BYTES", 1)
        shuffled_df = lookups.join_code_list(df, codes_df, "key", "left")
        assert "Broadcast" in plan_of(broadcast_df) and "Broadcast" not in plan_of(
            shuffled_df
        )
        assert (
            collect_sorted_rows(broadcast_df)
            == collect_sorted_rows(shuffled_df)
            == collect_sorted_rows(df.join(codes_df, "key", "left"))
        )

    def test_bands_are_inclusive_and_overlaps_do_not_duplicate_rows(self, spark):
        ages_df = create_df(
            spark, [(age,) for age in (9, 10, 15, 20, 21, 99, None)], "age long"
        )
        bands_df = create_df(
            spark,
            [(10, 15, 1), (15, 20, 2), (90, 2**62, 3), (21, None, 4)],
            "low long, high long, off long",
        )
        assert collect_sorted_rows(
            lookup_band(ages_df, "age", bands_df, "low", "high", (0, 200)),
            "age",
            "bands",
            "off",
        ) == [
            (9, 0, None),
            (10, 1, 1),
            (15, 2, None),
            (20, 1, 2),
            (21, 0, None),
            (99, 1, 3),
            (None, 0, None),
        ]

    def test_band_lookup_rejects_domain_too_large_to_broadcast(self, spark):
        with pytest.raises(ValueError, match="at most"):
            lookup_band(spark.range(1), "id", spark.range(1), "id", "id", (0, 10**9))

    def test_returns_last_row_per_key(self, spark):
        rng = Random(0)
        sequence_numbers = [-17, -16, -1, 0, 15, 16, 17, 31, 2**62]
        rows = [
            (key, rng.choice(sequence_numbers), value)
            for key, _, value in generate_skewed_rows(900)
        ]

        def build_expected_row(key, group):
            max_number = max(row[1] for row in group)
            last_values = [value for _, number, value in group if number == max_number]
            max_value = max(
                (value for *_, value in group if value is not None), default=None
            )
            return (
                key,
                max_number,
                len(last_values),
                last_values[0] if len(last_values) == 1 else None,
                max_value,
            )

        result_df = get_last_row_per_key(
            create_df(spark, rows), "key", "id", ["value"], {"greatest": "value"}
        )
        assert collect_sorted_rows(result_df) == sort_nulls_last(
            build_expected_row(*entry) for entry in group_by_key(rows).items()
        )

    def test_prefilter_restricts_table_to_batch_keys(self, spark, large):
        keys = [-(2**63), 40, 42, 42, *range(5000, 2_000_000, 9973), 2**63 - 1]
        for session, batch_keys in ((spark, keys), (large, keys[1:-1])):
            df = session.range(2_000_000)
            batch_df = create_df(
                session, [(key,) for key in [None, *batch_keys]], "id long"
            )
            assert collect_sorted_rows(prefilter_by_keys(df, batch_df, "id")) == [
                (key,) for key in sorted(set(keys[1:-1]))
            ]
            assert (
                collect_sorted_rows(prefilter_by_keys(df, batch_df.limit(0), "id"))
                == []
            )


class TestMutations:
    SCHEMA = "key long, value long"
    BATCHES = st.lists(
        st.tuples(st.none() | st.integers(0, 4), st.integers(0, 99)), max_size=6
    )

    @settings(max_examples=5)
    @given(BATCHES, st.lists(BATCHES, min_size=1, max_size=3))
    def test_upsert_replaces_rows_with_matching_keys(self, spark, target, batches):
        expected = target
        for batch in batches:
            batch_keys = {key for key, _ in batch} - {None}
            expected = [row for row in expected if row[0] not in batch_keys] + batch
        result_df = create_df(spark, target, self.SCHEMA)
        for batch in batches:
            result_df = mutations.upsert_by_key(
                result_df, create_df(spark, batch, self.SCHEMA), "key"
            )
        assert collect_sorted_rows(result_df) == sort_nulls_last(expected)

    def test_upsert_is_idempotent(self, either):
        target_df = create_df(either, [(1, 1), (2, 1), (2, 2)], self.SCHEMA)
        updates_df = create_df(either, [(2, 9), (3, 9)], self.SCHEMA)
        upserted_df = mutations.upsert_by_key(target_df, updates_df, "key")
        assert (
            collect_sorted_rows(upserted_df)
            == collect_sorted_rows(
                mutations.upsert_by_key(upserted_df, updates_df, "key")
            )
            == [(1, 1), (2, 9), (3, 9)]
        )

    def test_update_reads_original_values_and_applies_once_per_key(self, either):
        target_df = create_df(either, [(1, 10, 20), (2, 30, 40)])
        keys_df = create_df(either, [(1,), (1,)], "key long")
        swapped_df = mutations.update_by_key(
            target_df, keys_df, "key", {"id": F.col("value"), "value": F.col("id")}
        )
        assert collect_sorted_rows(swapped_df) == [(1, 20, 10), (2, 30, 40)]

    def test_inserts_match_columns_by_name_or_by_position(self, spark):
        target_df = create_df(spark, [], self.SCHEMA)
        assert collect_sorted_rows(
            mutations.insert_by_name(target_df, create_df(spark, [(5,)], "value long"))
        ) == [(None, 5)]
        assert collect_sorted_rows(
            mutations.insert_by_position(
                target_df, create_df(spark, [(1, 2)], "value long, key long")
            )
        ) == [(1, 2)]

    @pytest.mark.parametrize(
        ("insert", "schema"),
        [
            (mutations.insert_by_name, "other long"),
            (mutations.insert_by_name, "key string"),
            (mutations.insert_by_position, "key long"),
            (mutations.insert_by_position, "key long, value double"),
        ],
    )
    def test_insert_rejects_schema_mismatch(self, spark, insert, schema):
        with pytest.raises(SchemaMismatchError):
            insert(create_df(spark, [], self.SCHEMA), create_df(spark, [], schema))


class TestSequences:
    @staticmethod
    def numbered_rows():
        rng = Random(1)
        key_number_pairs = [
            (key, number)
            for key in range(6)
            for number in range(-9, 40)
            if rng.random() < 0.8
        ]
        return [
            (key, number, rng.choice([None, None, 1, 2, 3]))
            for key, number in key_number_pairs
        ]

    def test_consecutive_runs_span_block_boundaries(self, spark):
        rows, expected_runs = self.numbered_rows(), []
        for key, number, value in rows:
            if not expected_runs or (expected_runs[-1][0], expected_runs[-1][2]) != (
                key,
                number - 1,
            ):
                expected_runs.append([key, number, number, 0])
            expected_runs[-1][2:] = number, expected_runs[-1][3] + (value is None)
        result_df = find_consecutive_runs(
            create_df(spark, rows),
            "key",
            "id",
            {"blank": F.isnull("value")},
            block_bits=2,
        )
        assert collect_sorted_rows(result_df) == list(map(tuple, expected_runs))

    def test_counts_reversals_across_blocks_and_nulls(self, spark):
        def build_expected_row(key, group):
            values = [value for *_, value in group if value is not None]
            return (
                key,
                sum(current <= previous for previous, current in pairwise(values)),
                group[-1][1],
                len(group),
            )

        rows = self.numbered_rows()
        result_df = count_reversals(
            create_df(spark, rows),
            "key",
            "id",
            "value",
            {"rows": F.lit(1)},
            block_bits=1,
        )
        assert collect_sorted_rows(result_df) == [
            build_expected_row(*entry) for entry in group_by_key(rows).items()
        ]


class TestBitmaps:
    def test_candidates_include_all_duplicates_with_false_positives_only_near_triplicates(
        self, spark
    ):
        ids = [
            -(2**63),
            -(2**63),
            -1,
            -1,
            0,
            5,
            63,
            63,
            64,
            130,
            131,
            131,
            131,
            2**63 - 1,
            2**63 - 1,
            None,
            None,
        ]
        df = create_df(
            spark, [(1, value) for value in ids] + [(2, 5)], "key long, id long"
        )
        expected_candidates = [-(2**63), -1, 63, 130, 131, 2**63 - 1]
        assert collect_sorted_rows(find_duplicate_id_candidates(df, "id", ["key"])) == [
            (1, value) for value in expected_candidates
        ]

    def test_distinct_id_counts_are_exact(self, spark):
        ids = [-(2**63), -65, -64, -1, -1, 0, 31, 32, 63, 63, 64, 2**63 - 1]
        rows = [(1, value) for value in ids] + [(2, None)]
        assert collect_sorted_rows(
            count_distinct_ids(create_df(spark, rows, "key long, id long"), "key", "id")
        ) == [(1, 12, 10), (2, 0, 0)]


def test_connected_components_handles_long_chains_and_star_graphs(either):
    chain = Random(2).sample(range(1000, 1040), 40)
    edges = [
        *pairwise(chain),
        *((99, leaf) for leaf in range(60, 140)),
        (5, 5),
        (1, 2),
        (2, 1),
        (3, None),
    ]
    expected = [
        (2, 1),
        *((node, 60) for node in range(61, 140)),
        *((node, 1000) for node in range(1001, 1040)),
    ]
    assert (
        collect_sorted_rows(
            connected_components(create_df(either, edges, "a long, b long"), "a", "b")
        )
        == expected
    )


class TestSampling:
    def test_sample_has_exact_sizes_and_is_independent_of_row_order(self, spark, large):
        rows = generate_skewed_rows(900)
        sampled_rows = collect_sorted_rows(
            stratified_sample(create_df(spark, rows), "key", "id", 0.1, seed=3)
        )
        stratum_sizes = {key: len(group) for key, group in group_by_key(rows).items()}
        assert Counter(row[0] for row in sampled_rows) == {
            key: ceil(size / 10) for key, size in stratum_sizes.items()
        }
        assert all(
            (size, weight) == (stratum_sizes[key], size / ceil(size / 10))
            for key, _, _, size, weight in sampled_rows
        )
        assert (
            collect_sorted_rows(
                stratified_sample(
                    create_df(large, rows[::-1]), "key", "id", 0.1, seed=3
                )
            )
            == sampled_rows
        )
        assert (
            collect_sorted_rows(
                stratified_sample(create_df(spark, rows), "key", "id", 0.1, seed=4)
            )
            != sampled_rows
        )

    @pytest.mark.parametrize("share", [0, 1.5])
    def test_rejects_invalid_sampling_fraction(self, spark, share):
        with pytest.raises(ValueError, match="share"):
            stratified_sample(create_df(spark, []), "key", "id", share, seed=0)


class TestConstraints:
    def test_spaces_are_not_missing_values(self, spark):
        df = create_df(
            spark, [(1, ""), (None, " "), (3, None)], "key long, name string"
        )
        assert collect_sorted_rows(count_missing_values(df)) == [
            ("key", 3, 1, 0),
            ("name", 3, 1, 1),
        ]

    def test_distinguishes_exact_duplicates_from_conflicts(self, either):
        rows = [(1, None)] * 30 + [(2, 1), (2, 1), (2, None), (3, 1)]
        assert collect_sorted_rows(
            find_duplicate_keys(create_df(either, rows, "key long, value long"), "key")
        ) == [(1, 30, 1), (2, 3, 2)]

    def test_width_check_uses_byte_length_and_reports_character_length(self, spark):
        df = create_df(
            spark,
            [(1, "abc"), (2, "añb"), (3, "abcd"), (4, None)],
            "key long, name string",
        )
        oversized_df = find_oversized_values(df, {"name": 3}, ["key"])
        assert collect_sorted_rows(oversized_df) == [
            (2, "name", 3, 3, 4, True),
            (3, "name", 3, 4, 4, False),
        ]


def test_bitmap_prefilter_keeps_adjacent_ids_at_high_cardinality(spark):
    ids_df = create_df(spark, [(-7,), (40,)], "id long")
    assert collect_sorted_rows(
        prefilter_by_bitmap(spark.range(-100, 100), ids_df, "id", count=10**7)
    ) == [(-8,), (-7,), (40,), (41,)]


@pytest.mark.parametrize("spread", [False, True])
def test_explode_by_count_numbers_rows_across_blocks(spark, spread):
    counts_df = create_df(
        spark, [(None,), (-1,), (0,), (1,), (65_536,), (131_073,)], "n long"
    )
    totals_df = (
        explode_by_count(counts_df, F.col("n"), "step", spread=spread)
        .groupBy("n")
        .agg(F.count("*"), F.sum("step"))
    )
    assert collect_sorted_rows(totals_df) == [
        (n, n, n * (n + 1) // 2) for n in (1, 65_536, 131_073)
    ]


def test_band_lookup_raises_on_value_outside_domain(spark):
    bands_df = create_df(spark, [(0, 500)], "low long, high long")
    with pytest.raises(PySparkException, match="age 201 lies outside"):
        lookup_band(
            spark.range(200, 202).toDF("age"), "age", bands_df, "low", "high", (0, 200)
        ).collect()
