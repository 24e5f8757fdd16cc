"""Helpers that build small plan sheets and a row-by-row model of the sheet reader."""

from __future__ import annotations

import math
import re
from bisect import bisect_right

PLAN_ROWS_SCHEMA = ("plan_id BIGINT, row_number INT, label STRING, total_raw STRING, unused_raw STRING, "
                    "lectures_raw STRING, practical_lab_raw STRING, self_work_raw STRING, "
                    "control_raw STRING")

#: Kinds of activities: place of their sum, and which of the three hour columns counts for them.
OWN_HOURS = {"Лекція": (1, 0), "Практична": (2, 1), "Лабораторна": (3, 1), "Самостійна": (4, 2)}

HEADER = [("hdr", None, None, None, None, None)] * 4


def sheet_rows(plan_id, rows, start=1):
    """(A, B, D, E, F, G) tuples -> plan_rows tuples; column C stays empty."""
    out = []
    for i, (a, b, d, e, f, g) in enumerate(rows, start=start):
        out.append((plan_id, i, a, _s(b), None, _s(d), _s(e), _s(f), g))
    return out


def _s(v):
    return None if v is None else str(v)


def random_plan(rng, length):
    """A sheet of headings and activities in any order, with hours and control cells drawn at random."""
    labels = ("СЕМЕСТР", "{} СЕМЕСТР", "РОЗДІЛ {}. А", "Тема {}", "Тема {}", "Лекція {}", "Практична {}", "Лабораторна {}",
              "Самостійна {}", "лекція {}", " ")
    hour = lambda: rng.choice((None, 0, rng.randrange(20), rng.randrange(40) / 4, "", " 3 "))
    return HEADER + [(rng.choice(labels).format(rng.randrange(1, 4)), *(hour() for _ in range(4)), rng.choice((None, "захист")))
                     for _ in range(length)]


# A plan made up for the tests, touching every ordering rule of the reader.
EDGE_PLAN = HEADER + [
    ("СЕМЕСТР", None, None, None, None, None),
    ("3 СЕМЕСТР", None, None, None, None, None),
    ("Тема 0", None, None, None, None, None),
    ("Лекція 0", 1, 1, 0, 0, None),
    ("РОЗДІЛ 1. А", None, None, None, None, None),
    ("Лекція X", 9, 9, 0, 0, None),
    ("Тема 1", None, None, None, None, None),
    ("Лекція 1", None, 2, 0, 1, "Опитування"),
    ("Семінарська 1", 2, 0, 2, 0, None),
    ("Практична 1", 1.5, 0, 1.5, 0, "захист"),
    ("4 СЕМЕСТР", None, None, None, None, None),
    ("Лекція 1", 5, 4, 0, 0, None),
    ("РОЗДІЛ 2. Б", None, None, None, None, None),
    ("Тема 1", None, None, None, None, None),
    ("Лабораторна 1", 0, 0, 2, 0, None),
    ("Тема 2", None, None, None, None, None),
    ("РОЗДІЛ 3. В", None, None, None, None, None),
]


def py_strip(s):
    return "" if s is None else s.strip()


def py_number(s):
    """Hours as the reader sees them: None/blank -> 0, plain number -> float, junk -> None."""
    if s is None:
        return 0.0
    t = s.strip()
    if t == "":
        return 0.0
    if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return float(t)
    return None


def model_plan(rows):
    """Kinds with carried labels, sums per (section, theme) and the semester of one plan.

    ``rows`` are plan_rows tuples. Headings are looked up by row number, and
    hours are summed over the finished labels. Sums are total, lectures,
    practical, lab and self-study hours.
    """
    labels = {r[1]: py_strip(r[2]) for r in sorted(rows, key=lambda r: r[1])}
    marked = {n: re.search("[0-9]+", text) for n, text in labels.items() if "СЕМЕСТР" in text}
    settled = min((n for n, digits in marked.items() if digits), default=math.inf)
    free = [n for n in labels if n not in marked or n > settled]
    sections = [n for n in free if labels[n].startswith("РОЗДІЛ")]
    themes = [n for n in free if labels[n].startswith("Тема")]
    latest = lambda places, n: places[at - 1] if (at := bisect_right(places, n)) else -1

    kinds = {}
    for n, text in labels.items():
        section, theme = latest(sections, n), latest(themes, n)
        kind = {section: "section", theme: "theme"}.get(n, "ignored")
        if kind == "ignored" and theme > section and text.startswith(tuple(OWN_HOURS)):
            kind = "activity"
        kinds[n] = (kind if n in free else "semester", labels.get(section), labels[theme] if theme > section else None)

    sums = {kinds[n][1:]: [0.0] * 5 for n in themes}
    for r in rows:
        if kinds[r[1]][0] == "activity":
            stated, *parts = (py_number(r[i]) or 0.0 for i in (3, 5, 6, 7))
            place, part = next(v for prefix, v in OWN_HOURS.items() if labels[r[1]].startswith(prefix))
            sums[kinds[r[1]][1:]][0] += stated or sum(parts)
            sums[kinds[r[1]][1:]][place] += parts[part]
    return kinds, sums, int(marked[settled][0]) if settled in marked else 5
