"""A small synthetic study for tests, with edge cases and deliberately corrupted rows."""

from datetime import UTC, datetime, timedelta
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from cohortcast.sources.schemas import BASE_PREDICTORS, SCORES

N_SUBJECTS = 220
NAN, INF = float("nan"), float("inf")
IDS = [
    -5,
    0,
    2**53 + 1,
    *(1_000 + 37 * n + 2**33 * (n % 2) for n in range(N_SUBJECTS - 3)),
]
# Skewed key: an untested subject that accounts for about a third of the lines and reports.
CONTROL_ID = IDS[3]


def write(tables, data_dir):
    for name, table in tables.items():
        pq.write_table(table, f"{data_dir}/{name}.parquet")
    return str(data_dir)


@cache
def tables():
    rng = np.random.default_rng(7)
    base = rng.normal(size=(N_SUBJECTS, 105)).round(3)
    medium = rng.integers(0, 60, size=(N_SUBJECTS, 199)).astype(float)
    wide = np.zeros((N_SUBJECTS, 44_850))
    nonzero_cols = [0, 44_849, *rng.choice(range(10, 44_849), 240, replace=False)]
    wide[:, nonzero_cols] = rng.normal(size=(N_SUBJECTS, len(nonzero_cols))).round(2)
    wide[:, 5] = rng.integers(0, 2, N_SUBJECTS) * 3
    wide[:, 6], wide[:, 7] = 0.1, wide[:, 7] + 1e6 + rng.integers(0, 9, N_SUBJECTS)

    scores = 100 + base[:, :6] @ rng.normal(0, 4, (6, 18))
    scores += rng.normal(0, 3, scores.shape)
    scores[:, 0] += 0.2 * medium[:, 0] + 5 * wide[:, 44_849]
    scores[:, 15] /= 100
    scores[:, 17] = 7.7
    base[:, 57], base[:, 104] = 0.3, base[:, 104] + 1e7
    medium[:, 10], medium[:, 11] = 0.7, medium[:, 12] + medium[:, 13]
    return {
        "demo": _make_demo_table(rng),
        "pred": _make_pred_table(base),
        "outcome": _make_outcome_table(scores.round(3)),
        "pred2_lines": _lines(medium, range(190)),
        "pred3_lines": _lines(wide, range(90)),
        "late_scores": _make_late_scores_table(rng),
        "stored_models": _make_stored_models_table(),
    }


def _make_demo_table(rng):
    gender = rng.choice(["F", "M"], N_SUBJECTS).tolist()
    age = rng.choice(["22", "26", "31", "100"], N_SUBJECTS).tolist()
    gender[7], gender[8], age[9] = None, None, None
    gender[11], gender[15], gender[19], age[23], age[27] = (
        "M ",
        "m",
        "Ü'\\",
        "NA",
        "36+",
    )
    return pa.table({"id": [*IDS[:-2], 17], "gender": gender[:-1], "age": age[:-1]})


def _make_numeric_table(ids, names, rows):
    columns = {
        name: pa.array(values, pa.float64()) for name, values in zip(names, zip(*rows))
    }
    return pa.table({"id": ids, **columns})


def _make_pred_table(values):
    rows = values.tolist()
    rows[31][0], rows[35][104], rows[39][57], rows[43] = None, NAN, INF, [None] * 105
    rows[32][1], rows[33][57], rows[34][104] = -INF, None, NAN
    return _make_numeric_table(IDS, BASE_PREDICTORS, rows)


def _make_outcome_table(values):
    rows = values.tolist()
    rows[44][0], rows[45][6], rows[46][15], rows[48] = None, NAN, INF, [None] * 18
    tested_indices = [i for i in range(N_SUBJECTS) if i % 4 != 3]
    return _make_numeric_table(
        [*(IDS[i] for i in tested_indices), 19],
        SCORES,
        [*(rows[i] for i in tested_indices), rows[0]],
    )


def _lines(values, row_indices):
    def to_csv(row_index, overrides=()):
        fields = [
            f"{value:.10g}" if value else "0" for value in values[row_index].tolist()
        ]
        for position, text in dict(overrides).items():
            fields[position] = text
        return ",".join(fields)

    number_formats = {
        1: " +5. ",
        2: "\t.5",
        3: "-1.5E+1",
        4: "007",
        8: "-0.0",
        9: "1e-999",
        -1: "2\r",
    }
    missing = {
        0: "NA",
        1: "",
        2: " NaN",
        3: "Inf",
        4: "-Inf",
        6: "1e999",
        10: "  ",
        20: "NA",
    }
    malformed = [
        "na",
        "12d",
        "1.2.3",
        "−4",
        "#ERR",
        "+Inf",
        ".",
        "1e",
        "1 2",
        "0x1F",
        "٣",
        "4\n",
    ]
    lines = [(IDS[i], to_csv(i)) for i in row_indices]
    lines += [(CONTROL_ID, to_csv(100 + n % 50)) for n in range(len(lines) // 2 + 10)]
    lines += [
        (IDS[50], to_csv(50, number_formats)),
        (IDS[51], to_csv(51, missing)),
        (IDS[52], to_csv(52, missing)),
    ]
    lines += [(IDS[53], to_csv(53)), (IDS[54], to_csv(200)), (23, to_csv(201))]
    lines += [
        (IDS[60 + n], to_csv(60, {n * 9 - 1: text})) for n, text in enumerate(malformed)
    ]
    lines += [
        (None, to_csv(1)),
        (None, None),
        (IDS[1], None),
        (IDS[1], ""),
        (IDS[205], to_csv(2) + ","),
    ]
    lines += [(IDS[2], to_csv(2)[:40]), (IDS[2], ",".join([to_csv(2)] * 3))]
    table = pa.table(
        [range(5, 5 + 3 * len(lines), 3), *map(list, zip(*lines))],
        ["line_no", "id", "cells"],
    )
    return table.take(np.random.default_rng(1).permutation(len(lines)))


def _make_late_scores_table(rng):
    start = datetime(2025, 1, 31, 23, 30, tzinfo=UTC)

    def make_report(subject_id, name, hours=0, score=None):
        value = round(rng.normal(100, 9), 1) if score is None else score
        return subject_id, name, value, start + timedelta(hours=hours)

    reports = [
        make_report(subject_id, name, n)
        for n, subject_id in enumerate(IDS[7:130:4])
        for name in SCORES
    ]
    reports += [make_report(CONTROL_ID, SCORES[n % 3], n % 40) for n in range(280)]
    reports += [
        make_report(IDS[0], " O2 "),
        make_report(IDS[44], "o1"),
        make_report(IDS[135], "o3"),
        make_report(29, "o1"),
    ]
    reports += [
        make_report(IDS[47], "o1", 10),
        make_report(IDS[47], "o2", -500),
        make_report(IDS[47], "o3", 500),
    ]
    reports += [
        make_report(IDS[139], name) for name in (None, "", "o01", "o19", "\to1")
    ]
    reports += [
        make_report(IDS[51], "o1", 900, NAN),
        make_report(IDS[51], "o2", 900, INF),
        make_report(None, "o1"),
    ]
    reports += [(IDS[51], "o3", None, start), (IDS[51], "o4", 90.0, None)]
    columns = [range(len(reports)), *map(list, zip(*reports)), [start] * len(reports)]
    names = ["report_id", "id", "outcome_name", "score", "tested_at", "received_at"]
    table = pa.table(columns, names)
    return pa.concat_tables([table, table.take(list(range(0, len(reports), 7)))])


def _make_stored_models_table():
    weights_by_target = {
        "o1": {
            "(Intercept)": 90.0,
            "v1": 2.0,
            "v2": -1e-3,
            "genderM": 1.5,
            "age26": -0.5,
        },
        "o2": {"(Intercept)": 101.0},
        "o3": {
            "v105": 1e-5,
            "genderM ": 3.0,
            "genderÜ'\\": 4.0,
            "age99": 7.0,
            "gender": 1.0,
        },
        "o4": {"(Intercept)": 1.0, "v1": 0.0, "v58": 2.0},
        "o5": {"(Intercept)": 1.0, "V1": 1.0},
        "o6": {"(Intercept)": 1.0, "v2": NAN},
        "o7": {"(Intercept)": INF},
        "o8": {"v106": 1.0},
        "o9": {"v01": 1.0},
        "o10": {"v305": 1.0, "v45154": -2.0, "v3": 1.0},
        "o11": {"(Intercept)": 5.0, "v400": 1.0, "v310": 0.5},
        "O12": {"(Intercept)": 5.0},
    }
    rows = [
        (model, target, term, coef)
        for model in ("base", "wide", "other")
        for target, weights in weights_by_target.items()
        for term, coef in weights.items()
    ]
    return pa.table(
        list(map(list, zip(*rows))), ["model_name", "outcome_name", "term", "coef"]
    )
