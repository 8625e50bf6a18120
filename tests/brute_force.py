"""Brute-force reference implementations, for inputs small enough to compare all pairs."""

import re

import numpy as np
import pytest


def newest(rows, key):
    """Return the most recently loaded row for each non-null key."""
    sorted_rows = sorted(rows, key=lambda row: (row["execution_date"], row["id"]))
    return {row[key]: row for row in sorted_rows if row[key] is not None}


def get_valid_coordinates(rows, lat_col, lon_col):
    """Return each key's coordinates, skipping null, out-of-range and (0, 0) points."""
    points = {key: (row[lat_col], row[lon_col]) for key, row in rows.items()}
    return {
        key: (float(lat), float(lon))
        for key, (lat, lon) in points.items()
        if None not in (lat, lon)
        and abs(lat) <= 90
        and abs(lon) <= 180
        and (lat or lon)
    }


def find_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return [(node, min(components[node]), len(components[node])) for node in nodes]


def edit_distance(a, b):
    prev_row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        row = [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
        prev_row = row
    return prev_row[-1]


def find_closest_match(block_key, name, candidates, max_distance):
    """Return the id and edit distance of the block's closest candidate within ``max_distance``, or (None, None)."""
    distances = [
        (edit_distance(name, other), key)
        for block, other, key in candidates
        if block == block_key
    ]
    distance, key = min(distances, default=(max_distance + 1, None))
    return (key, distance) if distance <= max_distance else (None, None)


def count_open_minutes(text):
    """Count the distinct minutes covered by time ranges in the text, found by trying every substring."""
    minutes, start, text = set(), 0, text or ""
    while start < len(text):
        pattern = r"([0-9]{1,2})[:hH]([0-9]{2})? *- *([0-9]{1,2})[:hH]([0-9]{2})?"
        matches = (
            re.fullmatch(pattern, text[start:end])
            for end in range(len(text), start, -1)
        )
        if longest := next(filter(None, matches), None):
            from_hour, from_minute, to_hour, to_minute = map(int, longest.groups("0"))
            if max(from_minute, to_minute) < 60 and to_hour * 60 + to_minute <= 1440:
                minutes.update(
                    range(from_hour * 60 + from_minute, to_hour * 60 + to_minute)
                )
        start += longest.end() if longest else 1
    return len(minutes)


def assert_nearest(actual, places, sites, radius_km):
    results = actual.collect()
    assert sorted(row[0] for row in results) == sorted(places)
    keys = sorted(sites)
    lat, lon = np.radians([sites[key] for key in keys]).reshape(-1, 2).T
    for place, site, distance, n_within in results:
        place_lat, place_lon = np.radians(places[place])
        h = (
            np.sin((lat - place_lat) / 2) ** 2
            + np.cos(lat) * np.cos(place_lat) * np.sin((lon - place_lon) / 2) ** 2
        )
        km = 2 * 6371 * np.arcsin(np.sqrt(np.minimum(h, 1)))
        assert n_within == (km <= radius_km).sum()
        expected = (
            (keys[km.round(9).argmin()], pytest.approx(km.min(), abs=1e-7))
            if keys
            else (None, None)
        )
        assert (site, distance) == expected


def best_sum_of_squares(points, k, n_runs=10):
    """Return the lowest within-cluster sum of squares over several converged k-means++ runs."""
    rng, best = np.random.default_rng(7), np.inf
    for _ in range(n_runs):
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < k:
            weights = _squared(points, centroids).min(axis=1)
            centroids = np.vstack(
                [centroids, rng.choice(points, p=weights / weights.sum())]
            )
        for _ in range(200):
            labels = _squared(points, centroids).argmin(axis=1)
            prev = centroids
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
            if np.array_equal(prev, centroids):
                break
        best = min(best, _squared(points, centroids).min(axis=1).sum())
    return best


def assert_good_clusters(df, k):
    points = df[["latitude", "longitude"]].to_numpy()
    centroids = df[["hub_latitude", "hub_longitude"]].to_numpy()
    k = min(k, len(np.unique(points, axis=0)))
    assert (
        sorted(df.area.unique()) == list(range(k))
        and len(np.unique(centroids, axis=0)) == k
    )
    if k:
        means = (
            df.groupby("area")[["latitude", "longitude"]].transform("mean").to_numpy()
        )
        squared_distances = ((points - centroids) ** 2).sum(axis=1)
        assert np.hypot(*(means - centroids).T).max() <= 0.05
        assert (
            squared_distances
            <= _squared(points, np.unique(centroids, axis=0)).min(axis=1)
        ).all()
        assert squared_distances.sum() <= 2 * best_sum_of_squares(points, k)


def _squared(points, centroids):
    return ((points[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)
