from collections import defaultdict
from itertools import accumulate, islice

from georollup.operators.walks import resolve_root_paths
from georollup.plans.repair import repair_hierarchy
from georollup.plans.shared_sql import CLOSURE
from tests.support import assert_rows, create_df, sql_rows, write_tables


def test_resolve_root_paths_handles_deep_chains_orphans_and_cycles(spark):
    deep_chain = [
        (place_id, place_id - 1 if place_id else None) for place_id in range(70)
    ]
    orphans = [(100, 999), (101, 100)]
    cycles = [(200, 201), (201, 202), (202, 200), (203, 202), (204, 204)]
    paths_df = resolve_root_paths(
        create_df(
            spark, deep_chain + orphans + cycles, "place_id bigint, parent_id bigint"
        )
    )
    expected = [
        (place_id, list(range(place_id + 1)), False) for place_id, _ in deep_chain
    ]
    expected += [(100, [999, 100], True), (101, [999, 100, 101], True)]
    assert_rows(
        paths_df, expected + [(place_id, None, False) for place_id, _ in cycles]
    )


def assert_forest(rows):
    paths = {None: "/"} | {row.place_id: row.navigation_path for row in rows}
    assert len(paths) == len(rows) + 1
    for row in rows:
        assert row.navigation_path == f"{paths[row.parent_id]}{row.place_id}/"
        assert row.depth == row.navigation_path.count("/") - 1
        assert (row.basis == "root") == (row.parent_id is None)


def test_repairs_each_type_of_invalid_path(spark, tmp_path):
    valid_places = [(1, "/1/", 5.0, 5.0, "country"), (2, "/2/", 45.0, 45.0, "country")]
    for town_id in range(10, 20):
        country_id, degrees = (
            (1, town_id - 9.0) if town_id < 15 else (2, town_id + 25.0)
        )
        valid_places.append(
            (town_id, f"/{country_id}/{town_id}/", degrees, degrees, "town")
        )
        valid_places.append(
            (
                town_id * 10,
                f"/{country_id}/{town_id}/{town_id * 10}/",
                degrees,
                degrees,
                "museum",
            )
        )
    # These invalid rows are synthetic.
    invalid_places = [
        (30, "/1/11/", None, None, "museum"),
        (31, "", 3.001, 3.0, "museum"),
        (32, "/32/", 42.001, 42.0, "town"),
        (33, "/32/33/", 42.001, 42.0, "museum"),
        (34, "/1/10/34/", 41.0, 41.0, "museum"),
        (34, "/2/16/34/", 41.0, 41.0, "museum"),
        (35, "/1/36/35/", 6.0, 6.0, "town"),
        (36, "/1/35/36/", 6.0, 6.0, "museum"),
        (37, "/1/77/37/", None, None, "museum"),
        (38, "/39/38/"),
        (39, "/38/39/"),
        (40, ""),
    ]
    rows = repair_hierarchy(
        spark, write_tables(tmp_path, places=valid_places + invalid_places)
    ).collect()
    assert_forest(rows)
    rows_by_id = {row.place_id: row for row in rows}
    assert all(
        rows_by_id[place_id].navigation_path == path
        for place_id, path, *_ in valid_places
    )
    assert {
        place_id: (row.parent_id, row.basis)
        for place_id, row in rows_by_id.items()
        if 30 <= place_id < 100
    } == {
        30: (11, "own_path"),
        31: (12, "location"),
        32: (2, "location"),
        33: (32, "own_path"),
        34: (16, "own_path"),
        35: (1, "other_paths"),
        36: (35, "own_path"),
        37: (77, "own_path"),
        38: (None, "root"),
        39: (38, "own_path"),
        40: (None, "root"),
        77: (1, "other_paths"),
    }


def test_repair_preserves_all_places_and_valid_paths(spark, sample):
    rows = repair_hierarchy(spark, sample).collect()
    assert_forest(rows)
    repaired_paths = {row.place_id: row.navigation_path for row in rows}
    ids_query = f"""WITH {CLOSURE} SELECT parent_place_id FROM closure
        UNION SELECT place_id FROM places WHERE place_id IS NOT NULL"""
    assert {row[0] for row in sql_rows(sample, ids_query)} <= repaired_paths.keys()
    input_paths = defaultdict(set)
    for place_id, path in sql_rows(
        sample, "SELECT place_id, navigation_path FROM places"
    ):
        input_paths[place_id].add(path)

    def is_valid(place_id, path):
        """Return whether the path ends in place_id and each prefix is its last ID's only path."""
        ids = [int(segment) for segment in path.split("/") if segment]
        prefixes = accumulate(
            ids, lambda prefix, node_id: f"{prefix}{node_id}/", initial="/"
        )
        id_prefixes = zip(ids, islice(prefixes, 1, None))
        return ids[-1:] == [place_id] and all(
            input_paths.get(node_id) == {prefix} for node_id, prefix in id_prefixes
        )

    valid_paths = {
        place_id: path
        for place_id, paths in input_paths.items()
        for path in paths
        if is_valid(place_id, path)
    }
    assert (
        len(valid_paths) > 0.8 * len(input_paths)
        and valid_paths.items() <= repaired_paths.items()
    )
