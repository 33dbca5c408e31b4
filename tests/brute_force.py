"""Slow, direct versions of the jobs' computations, in pandas and numpy."""

import math
import re

import numpy as np
import pandas as pd

from forecourt.sources.tables import NUMERIC_FEATURES
from tests.support import is_held_out, load

FEATURES = list(NUMERIC_FEATURES)


def load_adverts(data_dir: str) -> pd.DataFrame:
    tables = [
        load(data_dir, "listings").assign(split="train"),
        load(data_dir, "unpriced_listings").assign(split="test"),
    ]
    return pd.concat(tables).sort_values(["split", "listing_id"], ignore_index=True)


def complete(data_dir: str) -> pd.DataFrame:
    return (
        load(data_dir, "listings")
        .dropna(subset=[*FEATURES, "price"])
        .sort_values("listing_id", ignore_index=True)
    )


def load_train_val(data_dir: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    rows = load(data_dir, "listings").dropna(subset="price").sort_values("listing_id")
    held_out = rows.listing_id.map(is_held_out)
    rows = rows.fillna(rows.loc[~held_out, FEATURES].median())
    return rows[~held_out].reset_index(drop=True), rows[held_out].reset_index(drop=True)


def standardised(train: pd.DataFrame, rows: pd.DataFrame) -> np.ndarray:
    return (
        (rows[FEATURES] - train[FEATURES].mean())
        / train[FEATURES].std(ddof=0).replace(0, 1)
    ).to_numpy()


def ridge(
    x: np.ndarray, y: np.ndarray, probes: np.ndarray, penalty: float = 0.0
) -> np.ndarray:
    x, y, probes = map(np.asarray, (x, y, probes))
    design = np.vstack([x - x.mean(axis=0), math.sqrt(penalty) * np.eye(x.shape[1])])
    slopes = np.linalg.lstsq(
        design, np.concatenate([y - y.mean(), np.zeros(x.shape[1])])
    )[0]
    return y.mean() + (probes - x.mean(axis=0)) @ slopes


def distances(point: np.ndarray, donors: np.ndarray) -> np.ndarray:
    """Mean squared difference over shared coordinates; NaN where none is shared."""
    squares = (donors - point) ** 2
    shared = (~np.isnan(squares)).sum(axis=1)
    return np.nansum(squares, axis=1) / np.where(shared > 0, shared, np.nan)


def nearest(
    apart: np.ndarray, eligible: np.ndarray | bool = True, count: int = 5
) -> np.ndarray:
    """Positions of the nearest donors, which must be in id order."""
    candidates = np.flatnonzero(~np.isnan(apart) & eligible)
    return candidates[np.argsort(apart[candidates], kind="stable")[:count]]


def neighbour_means(x: np.ndarray, y: np.ndarray, probes: np.ndarray) -> np.ndarray:
    return np.array(
        [np.asarray(y)[nearest(distances(probe, x))].mean() for probe in probes]
    )


def fill_from_neighbours(
    rows: pd.DataFrame, columns: list[str], coordinates: list[str]
) -> pd.DataFrame:
    train = rows[rows.split == "train"].sort_values("listing_id")
    points, donors = (own[coordinates].to_numpy(float) for own in (rows, train))
    values, lent = (own[columns].to_numpy(float, copy=True) for own in (rows, train))
    for row in np.flatnonzero(np.isnan(values).any(axis=1)):
        apart = distances(points[row], donors)
        for column in np.flatnonzero(np.isnan(values[row])):
            chosen = nearest(apart, ~np.isnan(lent[:, column]))
            values[row, column] = (
                lent[chosen, column].mean()
                if len(chosen)
                else train[columns[column]].mean()
            )
    return rows.assign(**dict(zip(columns, values.T)))


def _bayesian_ridge(x: np.ndarray, y: np.ndarray, probes: np.ndarray) -> np.ndarray:
    centred, target = x - x.mean(axis=0), y - y.mean()
    left, singular, right = np.linalg.svd(centred, full_matrices=False)
    noise, penalty, previous = 1 / y.var(), 1.0, np.inf

    def slopes() -> np.ndarray:
        return right.T @ (
            singular / (singular**2 + penalty / noise) * (left.T @ target)
        )

    for _ in range(300):
        current = slopes()
        used = (noise * singular**2 / (penalty + noise * singular**2)).sum()
        penalty = (used + 2e-6) / (current @ current + 2e-6)
        noise = (len(y) - used + 2e-6) / (
            ((target - centred @ current) ** 2).sum() + 2e-6
        )
        if np.abs(current - previous).sum() < 1e-3:
            break
        previous = current
    return y.mean() + (probes - x.mean(axis=0)) @ slopes()


def fill_iteratively(
    values: np.ndarray, trains: np.ndarray, sweeps: int = 10
) -> np.ndarray:
    gaps = np.isnan(values)
    filled = np.where(gaps, np.nanmean(values[trains], axis=0), values)
    for _ in range(sweeps):
        before = filled.copy()
        for column in np.argsort(gaps[trains].sum(axis=0), kind="stable"):
            others = np.delete(filled, column, axis=1)
            seen = trains & ~gaps[:, column]
            filled[gaps[:, column], column] = _bayesian_ridge(
                others[seen], filled[seen, column], others[gaps[:, column]]
            )
        if np.abs(filled - before)[trains].sum(axis=1).max() < 1e-3 * np.nanmax(
            np.abs(values[trains])
        ):
            break
    return filled


def power_curve(method: str, x: np.ndarray, exponent: float) -> np.ndarray:
    """The textbook curve plus ``1 / exponent``, a constant that would swamp it at extreme exponents."""
    x = np.asarray(x, dtype=np.longdouble)
    with np.errstate(invalid="ignore", divide="ignore"):
        if method == "box_cox":
            return np.where(x + 1e-6 > 0, (x + 1e-6) ** exponent / exponent, np.nan)
        below = 1 / exponent - ((1 - x) ** (2 - exponent) - 1) / (2 - exponent)
        return np.where(x >= 0, (x + 1) ** exponent / exponent, below)


def fit_power_exponent(method: str, x: np.ndarray) -> float:
    x, counts = np.unique(np.asarray(x, dtype=np.longdouble), return_counts=True)
    logs = np.log(x + 1e-6) if method == "box_cox" else np.sign(x) * np.log1p(np.abs(x))

    def likelihood(exponent: float) -> float:
        values = power_curve(method, x, exponent)
        variance = np.average(
            (values - np.average(values, weights=counts)) ** 2, weights=counts
        )
        return exponent * np.average(logs, weights=counts) - np.log(variance) / 2

    low, high = -20.0, 20.0
    while high - low > 1e-7:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if likelihood(middle + 1e-4) > likelihood(middle - 1e-4)
            else (low, middle)
        )
    return (low + high) / 2


def transformed(method: str, train: np.ndarray, x: np.ndarray) -> np.ndarray:
    x = np.asarray(x, dtype=float)
    if method in ("box_cox", "yeo_johnson"):
        exponent = fit_power_exponent(method, train)
        seen = power_curve(method, train, exponent)
        return ((power_curve(method, x, exponent) - seen.mean()) / seen.std()).astype(
            float
        )
    return {
        "original": x,
        "log": np.log1p(np.where(x > -1, x, np.nan)),
        "sqrt": np.sqrt(x.clip(0)),
    }[method]


def skewness(values: np.ndarray) -> float:
    centred = values - values.mean()
    return (centred**3).mean() / (centred**2).mean() ** 1.5


def deskewed(x: pd.Series, trains: pd.Series) -> tuple[str, np.ndarray]:
    seen = (trains & x.notna()).to_numpy()
    methods = (
        ["log", "sqrt", "box_cox", "yeo_johnson"]
        if x[seen].min() > 0
        else ["sqrt", "yeo_johnson"]
    )
    candidates = {method: transformed(method, x[seen], x) for method in methods}
    skews = {
        method: abs(skewness(values[seen])) for method, values in candidates.items()
    }
    method = next(
        method for method in methods if skews[method] <= min(skews.values()) + 1e-3
    )
    return method, candidates[method]


def _extract_make(title: str | None, names: re.Pattern) -> str | None:
    if title is None or not title.split():
        return None
    match = names.search(title.lower())
    return match[0] if match else title.lower().split()[0]


def _infer_fuel_type(advert, collected: pd.Series) -> str | None:
    texts = [
        text.lower()
        for text in (advert.description, advert.features, advert.category)
        if text
    ]
    words = ("petrol-electric", "diesel-electric", "diesel", "electric", "petrol")
    stored = collected.get(advert.listing_id)
    fallback = stored if stored and stored.lower() != "unknown" else None
    return advert.fuel_type or next(
        (word for text in texts for word in words if word in text), fallback
    )


def _extract_cylinder_count(text: str | None) -> float:
    match = re.search(r"\b(?:([0-9]+)[ -]?cylinders?|[vV] ?([0-9]+))\b", text or "")
    count = float(match[1] or match[2]) if match else 0
    return count if 1 <= count <= 12 else np.nan


def _lookup_market_value(advert, entries: pd.DataFrame) -> float:
    of_make = entries[entries.make_clean == advert.make]
    of_model = of_make.loc[
        [
            None not in (name, advert.model) and advert.model in name
            for name in of_make.model_split
        ]
    ]
    tiers = (of_model[of_model.reg_year == advert.reg_year], of_model, of_make)
    return next((tier.omv_clean.mean() for tier in tiers if len(tier)), np.nan)


def _derive_features(data_dir: str) -> pd.DataFrame:
    rows = load_adverts(data_dir)
    rows.loc[(rows.split == "train") & rows.listing_id.map(is_held_out), "split"] = (
        "val"
    )
    rows["curb_weight"] = rows.curb_weight.where(
        rows.curb_weight.between(440, 46000, inclusive="neither")
    )
    rows[["power", "engine_cap"]] = rows[["power", "engine_cap"]].where(
        lambda specs: specs > 1
    )
    rows["coe"] = np.minimum(
        rows.coe, np.where(rows.engine_cap <= 1600, 106000, 150001)
    )

    names = load(data_dir, "make_names").sort_values("make_no").make_name.str.lower()
    pattern = re.compile(
        rf"\b(?:{'|'.join(re.escape(name) for name in names if name)})\b"
    )
    rows["make"] = [_extract_make(title, pattern) for title in rows.title]
    rows["model"] = rows.model.str.replace("(", "")

    registered = pd.to_datetime(rows.reg_date, format="%d-%b-%Y", errors="coerce").dt
    rows["reg_year"], rows["reg_month"] = registered.year, registered.month
    rows["months"] = 12 * (2024 - rows.reg_year) + 11 - rows.reg_month
    rows["manufactured"] = rows.manufactured.fillna(
        rows.reg_year - (rows.reg_month == 12)
    )
    rows["car_age"], used = 2024 - rows.manufactured, 12 * (2024 - rows.reg_year)
    rows["coe_age_left"] = np.select(
        [used < 120, used <= 240, used > 240], [used, used - 120, 0], np.nan
    )
    category = rows.category.fillna("").str.lower()
    rows["age_range"] = np.select(
        [category.str.contains("parf car"), category.str.contains("coe car")],
        [0, 1],
        -1,
    )
    groups = [
        ["sports car"],
        ["luxury sedan", "suv"],
        ["hatchback", "stationwagon", "mid-sized sedan"],
        ["others", "mpv", ""],
    ]
    rows["type_group"] = np.select(
        [rows.type_of_vehicle.fillna("").isin(group) for group in groups],
        [1, 2, 3, 4],
        0,
    )

    specs, emissions = (
        load(data_dir, name)
        .sort_values("row_no")
        .drop_duplicates("listing_id")
        .set_index("listing_id")
        for name in ("listing_specs", "listing_emissions")
    )
    for ours, theirs in {
        "curb_weight": "kerb_weight",
        "power": "power",
        "engine_cap": "engine_capacity",
    }.items():
        rows[ours] = rows[ours].fillna(rows.listing_id.map(specs[theirs]))
    rows["fuel_type"] = [
        _infer_fuel_type(advert, specs.fuel_type) for advert in rows.itertuples()
    ]
    rows["cylinder_cnt"] = rows.features.map(_extract_cylinder_count)
    rows["emission_data"] = rows.listing_id.map(
        emissions.emission_text.str.extract(r"([0-9]+)\s*g/km")[0].astype(float)
    )
    return rows


def _build_indicators(
    rows: pd.DataFrame, prefix: str, own: list[set]
) -> dict[str, list[int]]:
    known = set().union(
        *(values for values, split in zip(own, rows.split) if split == "train")
    )
    return {
        f"{prefix}={value}": [int(value in values) for values in own] for value in known
    }


def prepare_recipe(
    data_dir: str,
    recipe: str,
    market_entries: pd.DataFrame,
    seen_by: dict | None = None,
) -> pd.DataFrame:
    """A whole recipe. Indicator columns are called ``<prefix>=<value>``.

    ``seen_by`` is given the training rows from which the ``groups``, the ``medians`` and the ``scaling`` are learned.
    """
    rows, final, seen_by = (
        _derive_features(data_dir),
        recipe == "final",
        {} if seen_by is None else seen_by,
    )
    trains = rows.split == "train"
    seen_by["groups"] = rows[trains]

    def per_group(values: pd.Series, keys: list[str], statistic) -> pd.Series:
        return (
            values.where(trains)
            .groupby([rows[key] for key in keys])
            .transform(statistic)
        )

    for name in ("curb_weight", "power", "engine_cap"):
        rows[name] = rows[name].fillna(
            per_group(rows[name], ["make", "model"], "median")
        )
    usual = per_group(
        rows.cylinder_cnt, ["make", "model"], lambda counts: counts.mode().min()
    )
    rows["cylinder_cnt"] = rows.cylinder_cnt.fillna(usual)
    per_owner = (rows.months / rows.no_of_owners.replace(0, np.nan))[trains].mean()
    rows["no_of_owners"] = rows.no_of_owners.fillna(rows.months / per_owner)
    by_age, by_model = (
        per_group(rows.depreciation, ["make", "model", *age], "mean")
        for age in (["car_age"], [])
    )
    rows["depreciation"] = (
        rows.depreciation.fillna(by_age)
        .fillna(by_model)
        .fillna(rows.depreciation[trains].mean())
    )
    rates = (
        (rows.mileage / rows.months.where(rows.months > 0))[trains]
        .groupby(rows.type_of_vehicle)
        .mean()
        .fillna(0)
    )
    rows["mileage"] = rows.mileage.fillna(rows.months * rows.type_of_vehicle.map(rates))
    entries = market_entries.dropna(subset="omv_clean")
    unvalued = rows.omv.isna()
    rows.loc[unvalued, "omv"] = [
        _lookup_market_value(advert, entries) for advert in rows[unvalued].itertuples()
    ]
    seen_by["medians"] = rows[trains]
    if recipe in ("median", "final"):
        rows = rows.fillna(
            rows.loc[
                trains,
                [
                    "curb_weight",
                    "power",
                    "engine_cap",
                    "omv",
                    "cylinder_cnt",
                    "emission_data",
                ],
            ].median()
        )
    if final:
        listed = sorted(set(rows.type_of_vehicle[trains]) - {None, ""})
        kinds = {f"kind={kind}": rows.type_of_vehicle == kind for kind in listed}
        rows = fill_from_neighbours(
            rows.assign(**kinds), ["arf"], ["manufactured", "reg_year", "omv", *kinds]
        )

    tags = [
        set() if text is None else {tag.strip().lower() for tag in text.split(",")}
        for text in rows.category
    ]
    indicators = {
        **_build_indicators(
            rows,
            "type",
            [{kind} for kind in (rows.type_of_vehicle if final else rows.type_group)],
        ),
        **_build_indicators(rows, "fuel", [{fuel} for fuel in rows.fuel_type]),
        **_build_indicators(rows, "tag", tags),
    }
    rows = rows.assign(
        transmission_code=rows.transmission.map({"auto": 0, "manual": 1}), **indicators
    )
    measures = [*FEATURES, "car_age", "cylinder_cnt", "emission_data"]
    filled = [*measures, "reg_year", "reg_month", "coe_age_left", "transmission_code"]
    rows = fill_from_neighbours(
        rows,
        filled,
        [*filled, "age_range", *indicators, *([] if final else ["type_group"])],
    )

    seen_by["scaling"] = rows[trains]
    untouched = {"final": ["no_of_owners"], "untransformed": measures}.get(
        recipe, ["no_of_owners", "road_tax", "dereg_value", "arf"]
    )
    for name in set(measures) - set(untouched):
        values, seen = rows[name], rows.loc[trains, name]
        _, rows[name] = deskewed(
            (values - seen.min()) / (seen.max() - seen.min()) if final else values,
            trains,
        )
    return rows.sort_values(["split", "listing_id"], ignore_index=True)


def tree_predictions(
    x: np.ndarray, y: np.ndarray, depth: int, min_leaf_rows: int = 1
) -> np.ndarray:
    """The mean of each row's leaf in a tree that tries every split and takes the one with the least squared error."""
    sides = (column <= value for column in x.T for value in np.unique(column)[:-1])
    sides = [side for side in sides if min(side.sum(), (~side).sum()) >= min_leaf_rows]
    outputs = np.full(len(y), y.mean())
    if depth and sides:
        left = min(
            sides,
            key=lambda side: sum(y[own].var() * own.sum() for own in (side, ~side)),
        )
        for side in (left, ~left):
            outputs[side] = tree_predictions(x[side], y[side], depth - 1, min_leaf_rows)
    return outputs


def boosted_predictions(
    x: np.ndarray, y: np.ndarray, depth: int, rate: float, n_trees: int
) -> list[np.ndarray]:
    """The predictions with no tree, and after each one."""
    outputs = [np.full(len(y), y.mean())]
    for _ in range(n_trees):
        outputs.append(outputs[-1] + rate * tree_predictions(x, y - outputs[-1], depth))
    return outputs
