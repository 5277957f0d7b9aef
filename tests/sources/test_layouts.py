import pyarrow.parquet as pq

from varve.session import scoped_settings
from varve.sources.folders import Folder
from varve.sources.layouts import compare_sort_layouts


def test_layouts_differ_only_in_sort_order_and_long_runs_compress_best(spark, tmp_path):
    columns = ["pmod(hash(id), 2) AS coin", "pmod(xxhash64(id), 99) AS kind"]
    df = spark.range(20_000).selectExpr(*columns)
    layouts = [["coin"], ["kind", "coin"]]
    folder = Folder.at(spark, str(tmp_path))

    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        report = compare_sort_layouts(
            df, layouts, folder, ["sum(kind) AS total"]
        ).collect()

    total = df.selectExpr("sum(kind)").first()[0]
    assert [row.layout for row in report if row.is_smallest] == ["kind,coin"]
    for layout, row in zip(layouts, report, strict=True):
        files = list((tmp_path / "-".join(layout)).glob("*.parquet"))
        assert (row.row_count, row.total, len(files)) == (20_000, total, 8)
        assert row.bytes == sum(file.stat().st_size for file in files)
        for arrow_table in map(pq.read_table, files):
            assert arrow_table == arrow_table.sort_by(
                [(name, "ascending") for name in layout]
            )
