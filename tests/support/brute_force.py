"""In-memory reference implementation of the study.

Reads the raw rows directly and shares no code with the library.
"""

import hashlib
import re
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

SCORES = [f"o{number}" for number in range(1, 19)]
FIXED_GRID = 10 ** (3 - 6 * np.arange(100) / 99)
FILES = {"pred2_lines": range(106, 305), "pred3_lines": range(305, 45_155)}
_NUMBER_PATTERN = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", re.ASCII)


def parse_field(field):
    """Parse a field as a float, returning NaN if missing or non-finite and None if malformed."""
    text = field.strip(" \t\r")
    if text in ("", "NA", "NaN", "Inf", "-Inf"):
        return np.nan
    if not _NUMBER_PATTERN.fullmatch(text):
        return None
    return float(text) if np.isfinite(float(text)) else np.nan


def draw(seed, ids):
    return np.array(
        [int(hashlib.md5(f"{seed}:{id}".encode()).hexdigest()[:8], 16) for id in ids]
    )


def assign_folds(ids):
    return draw(10, ids) % 10


@cache
def table(data_dir, name):
    df = pq.read_table(f"{data_dir}/{name}.parquet").to_pandas().set_index("id")
    return df if name == "demo" else df.where(np.isfinite(df))


@cache
def block(data_dir, name):
    latest_by_id = {}
    for line in (
        pq.read_table(f"{data_dir}/{name}.parquet").sort_by("line_no").to_pylist()
    ):
        fields = [] if line["cells"] is None else line["cells"].split(",")
        parsed = {field: parse_field(field) for field in set(fields)}
        is_valid = len(fields) == len(FILES[name]) and None not in parsed.values()
        if is_valid and line["id"] is not None:
            latest_by_id[line["id"]] = [parsed[field] for field in fields]
    return pd.DataFrame(
        np.array([*latest_by_id.values()]),
        [*latest_by_id],
        [f"v{n}" for n in FILES[name]],
    )


@cache
def features(data_dir, *files):
    demo = table(data_dir, "demo")
    dummies = {
        column
        + level: (demo[column] == level).astype(float).where(demo[column].notna())
        for column in demo
        for level in sorted(demo[column].dropna().unique())[1:]
    }
    feature_dfs = [
        pd.DataFrame(dummies),
        table(data_dir, "pred"),
        *(block(data_dir, f) for f in files),
    ]
    return pd.concat(feature_dfs, axis=1, join="inner")


def get_complete_rows(x, y):
    ids = x.dropna().index.intersection(y.dropna().index)
    return x.loc[ids], y.loc[ids]


def training(data_dir, *files, scores=SCORES):
    return get_complete_rows(
        features(data_dir, *files), table(data_dir, "outcome")[scores]
    )


def fill_with_means(x, train_ids):
    x_train = x.loc[train_ids]
    means = (
        x_train.mean().where(x_train.min() != x_train.max(), x_train.min()).fillna(0.0)
    )
    return pd.DataFrame(np.where(x.isna(), means, x), x.index, x.columns)


def centre_columns(values):
    shifted = values - values[0]
    return shifted - shifted.mean(axis=0)


def standardize(x):
    non_constant = x.max(axis=0) > x.min(axis=0)
    centred = centre_columns(x[:, non_constant])
    return non_constant, centred / centred.std(axis=0), centred.std(axis=0)


def derived_grid(x, y, family="lasso"):
    x = np.asarray(x)
    y = np.asarray(y).reshape(len(y), -1)
    max_penalty = np.linalg.norm(
        standardize(x)[1].T @ centre_columns(y) / len(y), axis=1
    ).max(initial=0.0)
    min_ratio = 0.01 if len(x) < x.shape[1] else 0.0001
    return (
        max_penalty
        * (1000 if family == "ridge" else 1)
        * min_ratio ** (np.arange(100) / 99)
    )


def _solve_lasso(z, y, penalty, start):
    """Solve the lasso with an active-set method, adding or dropping one feature per iteration."""
    coefs = start[:, 0].copy()
    signs = np.sign(start[:, 0])
    y = y[:, 0]
    while True:
        active = np.flatnonzero(signs)
        gram = z[:, active].T @ z[:, active] / len(y) + 1e-13 * np.eye(len(active))
        candidate = np.linalg.solve(
            gram, z[:, active].T @ y / len(y) - penalty * signs[active]
        )
        sign_flips = candidate * signs[active] < 0
        if sign_flips.any():
            step_sizes = np.where(
                sign_flips,
                coefs[active] / np.where(sign_flips, coefs[active] - candidate, 1),
                np.inf,
            )
            coefs[active] += step_sizes.min() * (candidate - coefs[active])
            coefs[active[step_sizes.argmin()]] = signs[active[step_sizes.argmin()]] = 0
            continue
        coefs[active] = candidate
        gradient = np.where(signs, 0, z.T @ (y - z[:, active] @ candidate) / len(y))
        if np.abs(gradient).max(initial=0) <= penalty * (1 + 1e-8):
            return coefs[:, None]
        signs[np.abs(gradient).argmax()] = np.sign(gradient[np.abs(gradient).argmax()])


def _solve_ridge(z, y, penalty, start):
    if not y.any():
        return np.zeros_like(start)
    return np.linalg.solve(
        z.T @ z + len(y) * penalty / y.std() * np.eye(z.shape[1]), z.T @ y
    )


def _solve_joint_lasso(z, y, penalty, start):
    """Solve the multi-task lasso by running accelerated proximal gradient descent to convergence."""
    gram = z.T @ z / len(y)
    cross_cov = z.T @ y / len(y)
    step_size = 1 / np.linalg.norm(gram, 2)
    coefs = start
    extrapolated = start
    momentum_steps = 0
    while True:
        prox_input = extrapolated - step_size * (gram @ extrapolated - cross_cov)
        row_norms = np.maximum(
            np.linalg.norm(prox_input, axis=1, keepdims=True), 1e-300
        )
        new_coefs = prox_input * np.maximum(1 - step_size * penalty / row_norms, 0)
        if np.abs(new_coefs - extrapolated).max() < 1e-11:
            return new_coefs
        momentum_steps = (
            0
            if ((extrapolated - new_coefs) * (new_coefs - coefs)).sum() > 0
            else momentum_steps + 1
        )
        coefs, extrapolated = new_coefs, new_coefs + momentum_steps / (
            momentum_steps + 3
        ) * (new_coefs - coefs)


def _solve_ols(z, y, penalty, start):
    independent = []
    for feature in range(z.shape[1]):
        residual = (
            z[:, feature]
            - z[:, independent] @ np.linalg.lstsq(z[:, independent], z[:, feature])[0]
        )
        if residual.std() > 1e-7:
            independent.append(feature)
    coefs = np.zeros_like(start)
    coefs[independent] = np.linalg.lstsq(z[:, independent], y)[0]
    return coefs


_SOLVERS = {
    "lasso": _solve_lasso,
    "ridge": _solve_ridge,
    "joint": _solve_joint_lasso,
    "ols": _solve_ols,
}


@dataclass
class FittedModel:
    """A linear model's coefficients, indexed by [penalty, feature, target], and training means."""

    coefs: np.ndarray
    x_mean: np.ndarray
    y_mean: np.ndarray

    @property
    def intercepts(self):
        return self.y_mean - self.x_mean @ self.coefs

    def predict(self, x, index=slice(None)):
        return self.y_mean + (np.asarray(x) - self.x_mean) @ self.coefs[index]


def fit(x, y, grid, family="lasso", choose=None):
    """Fit a model for each penalty in ``grid``.

    If given, ``choose(x, y)`` returns a mask of the features to use in this fit.
    """
    x = np.asarray(x)
    y = np.asarray(y).reshape(len(y), -1)
    non_constant, z, x_std = standardize(
        x if choose is None else x * choose(x, y[:, 0])
    )
    coefs = np.zeros((len(grid), x.shape[1], y.shape[1]))
    scaled_coefs = np.zeros((len(x_std), y.shape[1]))
    for index, penalty in enumerate(grid):
        scaled_coefs = _SOLVERS[family](z, centre_columns(y), penalty, scaled_coefs)
        coefs[index, non_constant] = scaled_coefs / x_std[:, None]
    return FittedModel(
        coefs, x[0] + (x - x[0]).mean(axis=0), y[0] + (y - y[0]).mean(axis=0)
    )


@dataclass
class TunedModel:
    grid: np.ndarray
    model: FittedModel
    out_of_fold: np.ndarray
    cvm: np.ndarray
    cvsd: np.ndarray

    @property
    def best(self):
        return int(np.argmax(self.cvm <= self.cvm.min() * (1 + 1e-9)))

    @property
    def one_error_up(self):
        return int(np.argmax(self.cvm <= self.cvm[self.best] + self.cvsd[self.best]))

    def index(self, rule):
        return self.best if rule == "min" else self.one_error_up

    def predict(self, x):
        return np.squeeze(self.model.predict(x, self.best))


def tune(x, y, grid=None, family="lasso", choose=None):
    grid = derived_grid(x, y, family) if grid is None else grid
    folds = assign_folds(x.index)
    x = np.asarray(x)
    y = np.asarray(y).reshape(len(y), -1)
    predictions = np.empty((len(grid), *y.shape))
    for fold in set(folds):
        held_out = folds == fold
        predictions[:, held_out] = fit(
            x[~held_out], y[~held_out], grid, family, choose
        ).predict(x[held_out])
    errors = np.square(predictions - y).sum(axis=2)
    fold_mse_by_row = np.array(
        [errors[:, folds == fold].mean(axis=1) for fold in folds]
    )
    cvsd = np.sqrt(fold_mse_by_row.var(axis=0) / (len(set(folds)) - 1))
    return TunedModel(
        grid, fit(x, y, grid, family, choose), predictions, errors.mean(axis=1), cvsd
    )


@cache
def tuned(data_dir, target, *files, family="lasso", derived=False):
    """Tune a model for one target, or for all targets in the joint model.

    Only rows with no missing values in any feature or target are used.
    """
    x, y = training(data_dir, *files)
    return tune(x, y[target] if target else y, None if derived else FIXED_GRID, family)


def load_untested_features(data_dir, *files):
    x = features(data_dir, *files)
    return x[~x.index.isin(table(data_dir, "outcome").index)]
