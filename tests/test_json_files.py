"""The job that gets only paths: JSON files in, model and CSV out."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException

from adscore import schema as S
from adscore.plans import jobs
from adscore.plans.model import ForestSettings
from adscore.sources import model_store
from adscore.sources.json_lines import json_scan, read_lines
from adscore.sources.storage import read_table

from tables import data_dir

FEW_TREES = ForestSettings(num_trees=3)


def write(path: str, lines: list[str]) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write("".join(f"{line}\n" for line in lines))
    return path


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory):
    """The small feeds as files at several depths: (training path, scoring path, lines to score)."""
    root = str(tmp_path_factory.mktemp("feeds"))
    for table in ("impression_lines", "request_lines"):
        lines = [r["line"] for r in read_table(spark, data_dir("sf0.001"), table).orderBy("line_id").collect()]
        write(f"{root}/{table}/plain.json", lines[::3])
        write(f"{root}/{table}/dt=2026-03-05/a.json", lines[1::3])
        write(f"{root}/{table}/dt=2026-03-05/hour=7/b.json", lines[2::3])
    return f"{root}/impression_lines", f"{root}/request_lines", lines


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_reads_every_line_of_files_and_folders(spark, feeds, scratch):
    # made-up lines: only the line feed ends one
    odd = ['{"impid":"a"}\r', "", "  ", '{"impid":"b \u0085c"}', '{"impid":"d"}\r{"impid":"e"}']
    path = write(os.path.join(scratch, "odd.json"), odd)
    assert [r["line"] for r in read_lines(spark, path).collect()] == odd
    assert [r["impid"] for r in json_scan(read_lines(spark, path)).collect()] == ["a", "b \u0085c", None]
    lines = read_lines(spark, feeds[1])
    assert lines.columns == ["line"]
    assert sorted(r["line"] for r in lines.collect()) == sorted(feeds[2])


def test_trains_once_and_scores_from_paths(spark, feeds, scratch):
    training, scoring, lines = feeds
    model, out = os.path.join(scratch, "model"), os.path.join(scratch, "csv")
    scored = jobs.score_json_files(spark, model, training, scoring, out, FEW_TREES)
    assert scored.columns == [jobs.LABEL_OUT, *jobs.EXPORT_COLUMNS]
    table = spark.createDataFrame([(line,) for line in lines], "line string")
    expected = jobs.score_job(spark, model, json_scan(table, S.REQUEST_SCHEMA), os.path.join(scratch, "table-csv"))
    first = rows(scored)
    assert first == rows(expected) and len(first) == len([line for line in lines if line.strip()])
    # With a model saved, the training path is not even looked at. One file is a path too.
    path = model_store.committed_model_path(spark, model)
    one = write(os.path.join(scratch, "all.json"), lines)
    assert rows(jobs.score_json_files(spark, model, os.path.join(scratch, "missing"), one, out)) == first
    assert model_store.committed_model_path(spark, model) == path


def test_missing_scoring_path_trains_nothing(spark, feeds, scratch):
    model = os.path.join(scratch, "model")
    with pytest.raises(AnalysisException):
        jobs.score_json_files(spark, model, feeds[0], os.path.join(scratch, "missing"), os.path.join(scratch, "csv"))
    assert not os.path.exists(model)
