from helpside.sources import filesystem
from helpside.sources.inputs import list_skipped_files


def test_distributed_listing_matches_hadoop_listing(spark, tmp_path, monkeypatch):
    # The file names with special characters are synthetic.
    empty_files = ["top.csv", "d1/a/1.csv", "d1/a/50% #[é]+ %41?.csv", "d ü%2/b/2.csv"]
    hidden_files = ["d1/a/_3.csv", "d1/.old/4.csv", "_d3/5.csv"]
    for name in [*empty_files, *hidden_files, "d1/a/6.csv", "d1/a/.6.csv.crc"]:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text("" if name in empty_files else "text")

    assert len(list(filesystem.list_top_level_entries(spark, str(tmp_path)))) == 4
    distributed_listing = sorted(list_skipped_files(spark, str(tmp_path)).collect())
    assert (
        sorted(row.is_hidden for row in distributed_listing) == [False] * 4 + [True] * 3
    )

    monkeypatch.setattr(filesystem, "_opens_in_arrow", lambda uri: False)
    assert (
        sorted(list_skipped_files(spark, str(tmp_path)).collect())
        == distributed_listing
    )
