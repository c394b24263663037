"""Reading archived capture files line by line, with plain Python."""

import csv
import re

import pandas as pd


def parse_fields(line: str) -> list[str] | None:
    """Split with Python's own reader. An unclosed quote swallows the line that follows."""
    records = list(csv.reader([line, "next line"], delimiter=";"))
    return records[0] if len(records) == 2 else None


def read_archived_files(data_dir: str) -> dict[str, list[str] | None]:
    """Each capture's non-empty lines, and None for files that are no captures."""
    table = pd.read_parquet(f"{data_dir}/capture_lines.parquet").sort_values("line_no")
    found = {}
    for name, texts in table.groupby("file_name")["line_text"]:
        texts = [
            t.rstrip("\r") for t in "\n".join(texts).removeprefix("\ufeff").split("\n")
        ]
        found[name] = (
            list(filter(None, texts))
            if re.fullmatch(r"[^./][^/]*\.csv", name)
            else None
        )
    return found
