"""Naive row-by-row and character-by-character reference implementations of logic that SQL cannot express."""

import json
import math
import re
from collections import defaultdict
from collections.abc import Iterator
from datetime import datetime

from plantcast.schema import QUANTITY, RECORD_COLUMNS
from plantcast.settings import STANDARD_FEATURES, FeatureSettings


def group_by(rows: list[dict], *columns: str) -> dict[tuple, list[dict]]:
    """Group rows by the given columns."""
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[name] for name in columns)].append(row)
    return dict(groups)


def select_columns(rows: list[dict], *columns: str) -> list[dict]:
    """Select the given columns from each row."""
    return [{name: row[name] for name in columns} for row in rows]


def parse_csv(content: str) -> list[list[str]] | None:
    """Parse CSV text into records, or return None if a quoted field is unterminated."""
    text = content.removeprefix("\N{BYTE ORDER MARK}") + "\r\n"
    records = []
    fields = []
    field = ""
    state = "start"
    pos = 0
    while pos < len(text):
        token = (
            text[pos : pos + 2]
            if text.startswith('""' if state == "quoted" else "\r\n", pos)
            else text[pos]
        )
        pos += len(token)
        if state == "quoted" and token == '"':
            state = "plain"
        elif state == "quoted":
            field += token[0]
        elif token == '"' and state == "start":
            state = "quoted"
        elif token == ",":
            fields = [*fields, field]
            field = ""
            state = "start"
        elif token.endswith("\n"):
            if fields or state == "plain":
                records.append([*fields, field])
            fields, field, state = [], "", "start"
        else:
            field, state = field + token, "plain"
    return None if state == "quoted" else records


def inspect_file(file: dict) -> tuple[str, list[str], list[list[str]]]:
    """Return a file's status, lowercased header and data records."""
    if not (
        file["object_name"].startswith("demand/")
        and file["object_name"].endswith(".csv")
    ):
        return "ignored", [], []
    if file["content"] is None:
        return "unreadable", [], []
    records = parse_csv(file["content"])
    if records == []:
        return "empty", [], []
    if records is None or any(len(fields) > len(records[0]) for fields in records):
        return "malformed", [], []
    return "ok", [name.lower() for name in records[0]], records[1:]


def text_records(files: list[dict]) -> list[dict]:
    """Return the untyped records of all loadable files, aligned by column name."""
    rows = []
    for file in files:
        _, header, records = inspect_file(file)
        for record_no, fields in enumerate(records, 1):
            values = dict(reversed(list(zip(header, fields))))
            known_fields = {
                name: values.pop(name, None) or None for name in RECORD_COLUMNS
            }
            extras = ";".join(
                f"{name}={value}" for name, value in sorted(values.items()) if value
            )
            rows.append(
                {
                    "object_name": file["object_name"],
                    "record_no": record_no,
                    **known_fields,
                    "extras": extras or None,
                }
            )
    return rows


def _try_parse(text: object, pattern: str, convert):
    try:
        value = (
            convert(text)
            if isinstance(text, str) and re.fullmatch(pattern, text, re.ASCII)
            else None
        )
    except ValueError:
        return None
    return None if value in (math.inf, -math.inf) else value


def validated_records(files: list[dict]) -> list[dict]:
    """Return typed records, with any validation error in `problem`."""
    rows = []
    for row in text_records(files):
        timestamp = _try_parse(
            row["collection_date"],
            r"\d{4}-\d\d-\d\d([ T](?!24)\d\d:\d\d:\d\d)?",
            datetime.fromisoformat,
        )
        quantity = _try_parse(row[QUANTITY], r"[+-]?\d+(\.\d+)?([eE][+-]?\d+)?", float)
        run_fields = {
            name: _try_parse(row[name], r"\d{1,18}", int)
            for name in ("run_period", "run_no")
        }
        error = (
            "bad_date"
            if timestamp is None
            else "bad_quantity" if row[QUANTITY] and quantity is None else None
        )
        rows.append(
            row
            | run_fields
            | {"collection_date": timestamp, QUANTITY: quantity, "problem": error}
        )
    return rows


def valid_records(files: list[dict]) -> list[dict]:
    """Return the typed records that pass validation."""
    rows = [row for row in validated_records(files) if row["problem"] is None]
    return select_columns(rows, "object_name", "record_no", *RECORD_COLUMNS, "extras")


def message_record(payload: str | None) -> dict | None:
    """Parse a JSON message into a record, or return None if it is invalid."""
    try:
        fields = json.loads(payload or "", parse_constant=int)
    except ValueError:
        return None
    if not isinstance(fields, dict):
        return None
    field_types = dict.fromkeys(RECORD_COLUMNS, (str,)) | {
        QUANTITY: (int, float),
        "run_period": (int,),
        "run_no": (int,),
    }
    row = {
        name: fields[name] if type(fields.get(name)) in allowed else None
        for name, allowed in field_types.items()
    }
    row |= {
        name: None
        for name in ("run_period", "run_no")
        if not -(2**63) <= (row[name] or 0) < 2**63
    }
    row["collection_date"] = _try_parse(
        row["collection_date"], r"[\d-]{10}T(?!24)[\d:]{8}", datetime.fromisoformat
    )
    row[QUANTITY] = _try_parse(str(row[QUANTITY]), ".*", float)
    return (
        None
        if None in (row["org"], row["item_code"], row["collection_date"], row[QUANTITY])
        else row
    )


def week_features(
    y: list[float],
    week: int,
    prev_series: list[float] | None,
    settings: FeatureSettings,
) -> dict:
    """Compute one week's features from the full padded series and that of the plant's previous item."""
    observed = y[: week - settings.delay]
    angle = 2 * math.pi * week / settings.season_weeks
    features = {
        "week_number": week,
        "week_sin": math.sin(angle),
        "week_cos": math.cos(angle),
    }
    features["is_live"] = int(any(observed))
    features |= {
        f"lag_{lag}": y[week - lag - 1] if week > lag else 0.0 for lag in settings.lags
    }
    for window in settings.windows:
        source = (
            observed
            if len(observed) >= window
            else (settings.carry_warmup and prev_series) or []
        )
        features[f"rolling_avg_{window}"] = (
            sum(source[-window:]) / window if len(source) >= window else 0.0
        )
        pct_change = 0.0
        if len(observed) > window:
            pct_change = (
                observed[-1] / observed[-1 - window] - 1
                if observed[-1 - window]
                else float(observed[-1] != 0)
            )
        features[f"rolling_pct_change_{window}"] = pct_change
    return features


def contributions(model: dict, features: dict) -> dict[str, float]:
    """Return the base value and each split feature's contribution, which sum to the prediction."""
    scaled = {
        s["feature"]: (features[s["feature"]] - s["mean"]) / s["scale"]
        for s in model["scaler"]
    }
    contribs = defaultdict(float, base=model["base_score"])
    for tree in model["trees"]:
        node = tree["nodes"][0]
        contribs["base"] += node["value"]
        while name := node.get("feature"):
            condition_met = (
                scaled[name] < node["threshold"]
                if name in scaled
                else str(features[name]) in node["categories"]
            )
            child = tree["nodes"][node["yes_node" if condition_met else "no_node"]]
            contribs[name] += child["value"] - node["value"]
            node = child
    return contribs


def forecast(
    panel: list[dict],
    models: list[dict],
    horizon: int = 4,
    weeks_back: int = 0,
    settings: FeatureSettings = STANDARD_FEATURES,
) -> Iterator[dict]:
    """Yield recursive forecasts from a panel that ends in four future weeks, recomputing all features each week."""
    by_plant = group_by(
        sorted(panel, key=lambda row: (row["item_code"], row["week_number"])), "org"
    )
    for model in models:
        series = list(group_by(by_plant.get((model["org"],), []), "item_code").values())
        origin = len(series[0]) - 4 - weeks_back if series else 0
        if origin < 1:
            continue
        quantities = [
            [row[QUANTITY] for row in rows[:origin]] + [0.0] * horizon
            for rows in series
        ]
        for week in range(origin + 1, origin + horizon + 1):
            series_contribs = [
                contributions(
                    model, rows[0] | week_features(y, week, prev_series, settings)
                )
                for rows, y, prev_series in zip(series, quantities, [None, *quantities])
            ]
            for rows, y, contribs in zip(series, quantities, series_contribs):
                y[week - 1] = max(sum(contribs.values()), 0.0)
                forecast_fields = {
                    "week_number": week,
                    "origin_week": origin,
                    "lead_weeks": week - origin,
                    "parts": contribs,
                }
                actual = rows[week - 1][QUANTITY] if weeks_back else None
                yield rows[0] | forecast_fields | {
                    QUANTITY: y[week - 1],
                    "actual": actual,
                }
