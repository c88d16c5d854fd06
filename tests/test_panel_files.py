"""Tests for the expanded panel's output files."""

import gzip

from rationlens.plans.districts import build_monthly_panel


def test_panel_is_written_as_compressed_csv_with_headers(spark, small_data, tmp_path):
    panel_df = build_monthly_panel(spark, small_data, output=str(tmp_path), months=24)
    compressed_parts = [file.read_bytes() for file in tmp_path.glob("part-*")]
    csv_texts = [gzip.decompress(content).decode() for content in compressed_parts]
    assert {text.partition("\n")[0] for text in csv_texts} == {
        ",".join(panel_df.columns)
    }
    assert sum(text.count("\n") - 1 for text in csv_texts) == panel_df.count()
    assert 5 * sum(map(len, compressed_parts)) < sum(map(len, csv_texts))
