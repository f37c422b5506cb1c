"""Weighted isotonic fit of bin bad rates (pool-adjacent-violators), for one feature's bins."""

from __future__ import annotations

import numpy as np
import pandas as pd


def isotonic_blocks(bad: np.ndarray, rows: np.ndarray, rising: bool) -> list[list[int]]:
    """Pool-adjacent-violators on pooled rates; returns the blocks of bin positions."""
    blocks: list[list] = []  # [bad, rows, members]
    for i in range(len(rows)):
        blocks.append([float(bad[i]), float(rows[i]), [i]])
        while len(blocks) > 1:
            a, b = blocks[-2], blocks[-1]
            ra, rb = a[0] / a[1], b[0] / b[1]
            if (ra > rb) if rising else (ra < rb):
                blocks[-2:] = [[a[0] + b[0], a[1] + b[1], a[2] + b[2]]]
            else:
                break
    return [blk[2] for blk in blocks]


def rebin_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("bin").reset_index(drop=True)
    bad = pdf["bad"].to_numpy(dtype=float)
    rows = pdf["rows"].to_numpy(dtype=float)
    rate = bad / rows
    best = None
    for rising in (True, False):
        blocks = isotonic_blocks(bad, rows, rising)
        fit = np.empty(len(rows))
        for members in blocks:
            fit[members] = bad[members].sum() / rows[members].sum()
        sse = float(np.sum(rows * (rate - fit) ** 2))
        if best is None or sse < best[0]:
            best = (sse, rising, fit)
    _, rising, fit = best
    out, start = [], 0
    for i in range(1, len(rows) + 1):
        if i == len(rows) or fit[i] != fit[start]:
            members = list(range(start, i))
            out.append((
                pdf["feature"].iloc[0], len(out), int(pdf["bin"].iloc[start]), int(pdf["bin"].iloc[i - 1]),
                int(rows[members].sum()), float(bad[members].sum() / rows[members].sum()),
                "rising" if rising else "falling",
            ))
            start = i
    return pd.DataFrame(out, columns=["feature", "new_bin", "first_bin", "last_bin", "rows", "bad_rate", "direction"])
