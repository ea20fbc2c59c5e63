"""Test that many uploads are written to few directories and still read in file ID order."""

import pytest

from musterbook.sources import csv_exports


@pytest.mark.parametrize("mounted", [True, False])
def test_uploads_share_directories_and_sort_by_id(
    spark, tmp_path, monkeypatch, mounted
):
    if not mounted:
        monkeypatch.setattr(csv_exports, "mounted_path", lambda *_: None)
    uploads_df = (
        spark.range(-20, 230)
        .repartition(3)
        .selectExpr(
            "id * 7 AS file_id",
            "id || '.csv' AS file_name",
            r"'Tâche\r\n' || id AS content",
        )
    )
    csv_exports.write_upload_files(uploads_df, f"{tmp_path}/up loads")
    files = sorted(str(file) for file in tmp_path.glob("up loads/*/[!._]*"))
    contents = [(tmp_path / file).read_bytes().decode() for file in files]
    assert contents == [f"Tâche\r\n{n}\n" for n in range(-20, 230)]
    assert len({file.rpartition("/")[0] for file in files}) == 2
