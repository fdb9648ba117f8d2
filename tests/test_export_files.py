"""CSV exports read with record numbers in file order, over small files made up for the test."""

from __future__ import annotations

import os

import pytest

from carestar.session import stager
from carestar.sources.csv import read_export_files


def write(folder, export_id, name, text):
    path = os.path.join(folder, f"export_id={export_id}")
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, name), "w", encoding="utf-8", newline="") as f:
        f.write(text)


def read(spark, folder, columns=("name", "why", "why_not")):
    return read_export_files(
        spark, folder, columns, stager(spark, "exports"), {"explain": "why", "explain.1": "why_not"})


HEADER = " Name ,Explain,Explain,(Extra)\n"


def test_records_are_numbered_by_export_file_and_place(spark, scratch_dir):
    write(scratch_dir, 10, "a.csv", HEADER + "five,,,\n")
    write(scratch_dir, 9, "b.csv", HEADER + "three,x,y,z\nfour,,é,\n")
    write(scratch_dir, 9, "a.csv", HEADER + 'one," a ""quoted""\nline, ",,\ntwo,,,\n')
    write(scratch_dir, 11, "a.csv", HEADER)
    assert sorted(tuple(r) for r in read(spark, scratch_dir).collect()) == [
        (1, 9, "one", ' a "quoted"\nline, ', None), (2, 9, "two", None, None), (3, 9, "three", "x", "y"),
        (4, 9, "four", None, "é"), (5, 10, "five", None, None)]


def test_missing_columns_and_other_headers_fail(spark, scratch_dir):
    write(scratch_dir, 1, "a.csv", HEADER + "one,,,\n")
    with pytest.raises(ValueError, match="lack the columns age"):
        read(spark, scratch_dir, ("name", "age"))
    write(scratch_dir, 2, "a.csv", "Name,Explain,Reason,(Extra)\ntwo,,,\n")
    with pytest.raises(ValueError, match="different headers"):
        read(spark, scratch_dir)
