"""A small synthetic test dataset with many ties, duplicates, boundary cases and invalid values.

All malformed lines and payloads are intentional.
"""

import itertools
import json
import math
import random
from pathlib import Path

from gapwatch.operators.frames import BLOCK_BITS
from gapwatch.schemas import (
    MEASUREMENT_COLUMNS,
    NEIGHBOUR_COLUMNS,
    RISK_SCHEMA,
    SUMMARY_SCHEMA,
    TRACK_SCHEMA,
)
from tests.helpers import timestamp_at, csv_line, track_row, write_dataset

IDS = [0, 1, 2, 3, 4, 5, -6, 2**40]
# Recordings span frame 0 and the block boundaries at which trajectories are partitioned.
FIRST_FRAMES = {10: -12, 11: 2**BLOCK_BITS - 12, 5000: 2**16 - 12, -3: 1}
NON_FINITE = [math.nan, math.inf, -math.inf]


def _generate_track_row(
    rng: random.Random, recording_id: int, vehicle_id: int, frame: int
) -> dict:
    direction = -1 if vehicle_id in (4, 5) else 1
    row = track_row(
        recording_id=recording_id,
        id=vehicle_id,
        frame=frame,
        x=rng.choice([-50.0, -1.0, 0.0, 3.0, 5.0, 19.5, 20.0, 47.0, 48.0, 100.0, 1e7]),
        y=rng.choice([0.0, 2.0, 3.0, 15.0, 16.5]),
        width=rng.choice([4.0] * 12 + [0.0, -2.0, 10.0, 500.0, 1e9]),
        height=rng.choice([2.0] * 12 + [0.0, -1.0, 300.0]),
        x_velocity=direction * rng.choice([0.0, 10.0, 20.0, 20.0, 31.5]),
        y_velocity=rng.choice([0.0, 0.5, -1.0]),
        x_acceleration=direction * rng.choice([-3.0, -2.0, -1.5, 0.0, 1.0]),
        dhw=rng.choice([0.0, -1.0, 8.0, 30.0]),
        thw=rng.choice([0.0, 0.5, 1.0, 1.5, 2.0, 3.0]),
        ttc=rng.choice(
            [1.0, 2.0, 2.5] * (9 if vehicle_id < 3 else 1)
            + [0.0, -4.0, 3.0, 9.5, 800.0]
        ),
        preceding_x_velocity=direction * rng.choice([0.0, 15.0, 22.0]),
        lane_id=rng.choice([1, 2, 2, 2, 3]),
        loaded_at=timestamp_at(rng.choice([0, 30, 599, 605, 90_000])),
        **{name: rng.choice([*IDS, 0, 99]) for name in NEIGHBOUR_COLUMNS},
    )
    if vehicle_id in (3, 5) and rng.random() < 0.15:
        row[rng.choice([*MEASUREMENT_COLUMNS, "ttc"])] = rng.choice(NON_FINITE)
    return row


def _generate_track_fragments(rng: random.Random) -> list[dict]:
    """Generate track fragments of one to three rows, many of which could be stitched together."""
    rows = []
    for vehicle_id in range(100, 160):
        first_frame = rng.randrange(60)
        offset = rng.choice([0.0, 0.0, 1.0, 2.0])
        for frame in range(first_frame, first_frame + rng.randint(1, 3)):
            ttc = rng.choice([0.0, 4.0, 50.0, -1.0, 4.0, 2.0, math.inf, 7.0])
            values = {
                "x": 5.0 * frame + offset,
                "y": rng.choice([7.0, 8.5, 9.0]),
                "ttc": ttc,
            }
            rows.append(
                track_row(recording_id=12, id=vehicle_id, frame=frame, **values)
            )
    return rows


def _tracks(rng: random.Random) -> list[dict]:
    rows = _generate_track_fragments(rng)
    for recording_id, first_frame in FIRST_FRAMES.items():
        for vehicle_id in IDS:
            frame = first_frame
            while frame < first_frame + 30:
                num_versions = rng.choice([1, 1, 1, 2, 3])
                rows += [
                    _generate_track_row(rng, recording_id, vehicle_id, frame)
                    for _ in range(num_versions)
                ]
                frame += rng.choice([1] * 25 + [2, 5, 6, 7])
    rows += rng.sample(rows, 50) + [rows[-1]] * 200
    rng.shuffle(rows)
    return rows


def _generate_csv_lines(rng: random.Random) -> list[tuple]:
    files = {"a b.csv": 10, "ü+%41=:#.csv": 10, "_c.csv": 11, "d.csv": 13}
    rows = [
        ("header.csv", 1, 14, timestamp_at(0), "\ufeff" + ",".join(TRACK_SCHEMA.names))
    ]
    for name, recording_id in files.items():
        delivered_at = timestamp_at(rng.choice([30, 605, 100_000]))
        for line_no in range(1, 90):
            frame = FIRST_FRAMES.get(recording_id, 1) + rng.randrange(6)
            line = csv_line(
                **_generate_track_row(
                    rng, recording_id, rng.choice([*IDS[:5], 77]), frame
                )
            )
            malformed_lines = [
                "",
                " \t",
                line[:40],
                line.replace(",", ";"),
                f"x{line}",
                f"{line}.0",
            ]
            line = rng.choice([line] * 20 + [f'{line},"a, b"'] + malformed_lines)
            rows.append((name, line_no, recording_id, delivered_at, line))
    return rows


def _generate_metrics(rng: random.Random, columns: list[str]) -> dict:
    values = [0.0, 0.0, 1.0, 2.0, 2.0, 20.0, 20.0, -20.0, 0.1] * 3 + [None, *NON_FINITE]
    return {"id": rng.choice([*IDS, 1, 1, 1])} | {
        name: rng.choice(values) for name in columns[1:]
    }


def _messages(rng: random.Random, columns: list[str]) -> list[tuple]:
    rows = []
    for message_id in range(400):
        text = json.dumps(_generate_metrics(rng, columns))
        payload = rng.choice(
            [text] * 30 + [None, "", "[]", text[:-1], text.replace('"', "'")]
        )
        arrival = rng.randrange(50) * 300 + rng.choice([0, 0, 0, 0.25])
        delay = rng.choice([0, 0, 0, 300, 600, 600.001, -200_000, None])
        sent_at = None if delay is None else timestamp_at(arrival - delay)
        rows.append((message_id, sent_at, timestamp_at(arrival), payload))
    return rows + rng.choices(rows, k=60)


def _generate_extreme_rows(rng: random.Random) -> list[dict]:
    """Generate rows at the numeric type limits, which are valid for ingestion but prone to overflow."""
    integers = [-(2**63), 2**63 - 1]
    doubles = [-1.7e308, -1e200, 5e-324, 1e155, 1.7e308]
    rows = []
    for recording_id, first_frame in itertools.product(
        [10, 11, *integers], [-(2**63), 1, 2**63 - 14]
    ):
        for vehicle_id, frame in itertools.product(
            [1, 2, *integers], range(first_frame, first_frame + 14)
        ):
            row = _generate_track_row(rng, recording_id, vehicle_id, frame)
            row |= {
                name: rng.choice(doubles) for name in rng.sample(MEASUREMENT_COLUMNS, 3)
            }
            row |= {
                name: rng.choice(integers)
                for name in rng.sample([*NEIGHBOUR_COLUMNS, "lane_id"], 4)
            }
            rows.append(row)
    return rows


def write_edge_case_dataset(
    folder: Path, seed: int = 1, with_extremes: bool = False
) -> str:
    rng = random.Random(seed)
    recordings = [
        (10, 101, timestamp_at(0), " Rain "),
        (11, 101, timestamp_at(-800), ""),
        (12, None, timestamp_at(700), "rain"),
        (5000, 999, None, None),
        (77, 102, timestamp_at(0), "fog"),
    ]
    reviews = [
        (
            review_id,
            rng.choice([10, 11, 99]),
            rng.choice(IDS),
            rng.choice([True, False, None]),
            None,
        )
        for review_id in range(40)
    ]
    return write_dataset(
        folder,
        tracks=_tracks(rng) + (_generate_extreme_rows(rng) if with_extremes else []),
        track_lines=_generate_csv_lines(rng),
        stored_summaries=[
            _generate_metrics(rng, SUMMARY_SCHEMA.names) | {"id": n % 70}
            for n in range(200)
        ],
        summary_messages=_messages(rng, SUMMARY_SCHEMA.names),
        risk_messages=_messages(rng, RISK_SCHEMA.names),
        recordings=recordings,
        sites=[(101, "Øst", 2, 16.0), (102, None, 3, math.nan), (103, "West", 2, None)],
        vehicle_reviews=reviews,
    )
