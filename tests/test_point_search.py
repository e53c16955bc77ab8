"""The coordinate search reads its input once."""

from __future__ import annotations

from shopfinder.operators.neighbours import point_neighbours

SCANS = "scan_id long, shop_id string, longitude double, latitude double"
QUERIES = ("row_id long, user_id string, mall_id string, time_stamp string, longitude double, "
           "latitude double, wifi_infos string")


def test_labelled_scans_are_read_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    # Made-up scans on a line, some of them far apart, so that some queries search twice.
    scans = [(i, f"s{i % 3}", 0.0001 * i * i, 0.0) for i in range(40)]
    behavior = spark.createDataFrame(scans, SCANS).mapInArrow(counted, SCANS)
    queries = spark.createDataFrame([(i, "u", None, None, 0.01 * i, 0.0, None) for i in range(15)], QUERIES)
    found = {(r["row_id"], r["nbr_rank"]): r["scan_id"] for r in point_neighbours(behavior, queries, 2).collect()}
    assert read.value == len(scans)
    for row_id in range(15):
        near = sorted(((x - 0.01 * row_id) ** 2, i) for i, _, x, _ in scans)[:2]
        assert [found[row_id, 1], found[row_id, 2]] == [i for _, i in near]
