"""A plain-Python reading of backup lines, used to check the Spark restore.

It follows the restore rules line by line on the driver, which is fine for
the few thousand lines of a test table and is never used by the library.
"""

from __future__ import annotations

import re
from collections import defaultdict


def parse_record(text: str) -> list[str]:
    fields, cur, quoted, i = [], [], False, 0
    while i < len(text):
        ch = text[i]
        if ch == '"':
            if quoted and i + 1 < len(text) and text[i + 1] == '"':
                cur.append('"')
                i += 1
            else:
                quoted = not quoted
        elif ch == "," and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
        i += 1
    fields.append("".join(cur))
    return fields


def files(rows):
    by_file = defaultdict(list)
    for file_name, line_no, line in rows:
        by_file[file_name].append((line_no, line))
    for file_name in by_file:
        by_file[file_name].sort()
    return by_file


def _strip(line: str, line_no: int) -> str:
    if line.endswith("\r"):
        line = line[:-1]
    if line_no == 1 and line.startswith("﻿"):
        line = line[1:]
    return line


def records(rows, multiline=True):
    """Yield (file_name, line_no, header_names, text) per record."""
    for file_name, lines in files(rows).items():
        header = None
        cur_no, cur = None, None
        for line_no, raw in lines:
            text = _strip(raw, line_no)
            if line_no == 1:
                header = [re.sub(r"^\s+|\s+$", "", x.replace('"', "")) for x in text.split(",")]
                continue
            if not multiline:
                yield file_name, line_no, header, text
                continue
            if cur is None:
                cur_no, cur = line_no, text
            else:
                cur = cur + "\n" + text
            if cur.count('"') % 2 == 0:
                yield file_name, cur_no, header, cur
                cur_no, cur = None, None
        if cur is not None:
            yield file_name, cur_no, header, cur
