"""Tests for writing one CSV file per source to mounted and non-mounted file systems."""

from pathlib import Path

import pytest

from quotemill import filesystem
from quotemill.sinks.dashboard_files import DashboardFiles

CSV_TEXTS = {
    1: 'commodity\n"Maïs\r\nKRN/t"\n',
    -2: "commodity\n",
    None: "commodity\nRice\n",
}


def save(spark, output_dir, csv_texts):
    sink = DashboardFiles(spark, str(output_dir))
    df = spark.createDataFrame(
        list(csv_texts.items()), "source_id long, csv_text string"
    )
    sink.replace_sources(df, len(csv_texts))
    return sink


def test_writes_one_file_per_source_on_mounted_disk(spark, tmp_path):
    version_dir = Path(save(spark, tmp_path, CSV_TEXTS).current_folder())
    contents = [file.read_bytes() for file in version_dir.glob("source_id=*/*")]
    assert sorted(contents) == sorted(text.encode() for text in CSV_TEXTS.values())


@pytest.mark.parametrize("mounted", [True, False])
def test_csv_text_round_trips_on_any_file_system(spark, tmp_path, monkeypatch, mounted):
    if not mounted:
        monkeypatch.setattr(filesystem, "mounted_path", lambda spark, path: None)
    files_df = (
        save(spark, tmp_path / "100% of é", CSV_TEXTS)
        .read()
        .select("source_id", "csv_text")
    )
    assert files_df.count() == len(CSV_TEXTS) and dict(files_df.collect()) == CSV_TEXTS
