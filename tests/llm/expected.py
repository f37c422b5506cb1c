"""Plain Python statements of what the corpus operators return, for small tables."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

SPACE = re.compile(r"[\x20\x09-\x0D]+")


def words(text: str | None) -> list[str]:
    return [w for w in SPACE.split(text or "") if w]


def rule_counts(text: str | None) -> tuple[int, ...]:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words."""
    text, found = text or "", words(text)
    lines = [x for x in text.split("\n") if words(x)]
    windows = [tuple(found[i:i + 8]) for i in range(len(found) - 7)]
    n = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if n[w] > 1 for k in range(8)}
    return (len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))


def luhn(digits: str) -> bool:
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def base_spans(text: str | None) -> list[tuple[str, int, int]]:
    digits = lambda s: re.sub("[^0-9]", "", s)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 16 <= len(digits(s)) <= 19 and luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(digits(s)) <= 15),
    }
    return [(k, *m.span()) for k, (p, valid) in kinds.items() for m in re.finditer(p, text or "") if valid(m[0])]


def shingles(text: str | None) -> frozenset:
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    found = words(low)
    return frozenset(tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))) if found else frozenset()


def linked_components(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    """doc_id to (set size, least doc_id reachable)."""
    sets = {i: shingles(t) for i, t in texts.items()}
    above = {i: i for i in texts}

    def root(x: int) -> int:
        while above[x] != x:
            x = above[x]
        return x

    ids = sorted(texts)
    for k, a in enumerate(ids):
        for b in ids[:k]:
            common = len(sets[a] & sets[b]) if sets[a] else 0
            if common and 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common):
                low, high = sorted((root(a), root(b)))
                above[high] = low
    return {i: (len(sets[i]), root(i)) for i in ids}


def without_repeated(texts: dict[int, str | None], span: int = 200) -> dict[int, tuple[int, int, int, str]]:
    """doc_id to (bytes, bytes removed, removed runs, digest of the rest)."""
    data = {i: (t or "").encode() for i, t in texts.items()}
    n = Counter(hash(d[k:k + span]) for d in data.values() for k in range(len(d) - span + 1))
    out = {}
    for i, d in data.items():
        gone = bytearray(len(d))
        for k in range(len(d) - span + 1):
            if n[hash(d[k:k + span])] > 1:
                gone[k:k + span] = b"\1" * span
        runs = len(re.findall(b"\1+", bytes(gone)))
        out[i] = (len(d), sum(gone), runs, hashlib.sha256(bytes(c for c, g in zip(d, gone) if not g)).hexdigest())
    return out


def licence_places(text: str | None) -> tuple[int, list[int], set[str]]:
    """Number of words, places of the counted licence names and their labels."""
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    hits = [(k, label) for p, label in phrases.items() for k in range(len(found)) if found[k:k + len(p.split())] == p.split()]
    return len(found), sorted(k for k, _ in hits), {label for _, label in hits}


def spelling_forms(texts: list[str | None]) -> dict[str, tuple]:
    """word to (form, root, n, number of near words, form's n)."""
    lower = lambda w: re.sub("[A-Z]", lambda m: m[0].lower(), w)
    n = Counter(lower(w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: k for w, k in n.items() if len(w) >= 6 and k >= 5}

    def near(a: str, b: str) -> bool:
        a, b = sorted((a, b), key=len)
        if len(b) - len(a) > 1 or a == b:
            return False
        return any(a[:i] == b[:i] and a[i + (len(a) == len(b)):] == b[i + 1:] for i in range(len(b)))

    around = {w: [v for v in n if near(w, v)] for w in n}
    best = {w: min(found, key=lambda v: (-n[v], v)) for w, found in around.items() if found}
    form = {w: best[w] if w in best and n[best[w]] >= 5 * n[w] else None for w in n}

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n[w], len(around[w]), n.get(form[w])) for w in n}


def collocations(rows: list[tuple[str | None, str | None]], least: int, top: int = 2000) -> set[tuple]:
    """(lang, rank, phrase, a, l, r, n, score) of (text, lang) rows."""
    f, n = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            found = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(found)
            f.update((lang, *found[i:i + k]) for k in range(1, 6) for i in range(len(found) - k + 1))
    frequent = {p: a for p, a in f.items() if len(p) > 2 and a >= least}
    inner = {(p[0], *p[i:j]) for p, a in frequent.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
             if j - i < len(p) - 1 and a >= f[(p[0], *p[i:j])]}
    ranked: dict[str, list] = {}
    for p, a in frequent.items():
        if p not in inner:
            cuts = [(f[p[:k + 1]], f[(p[0], *p[k + 1:])]) for k in range(1, len(p) - 1)]
            score, k = min((1000 * a * n[p[0]] // (l * r), k) for k, (l, r) in enumerate(cuts))
            ranked.setdefault(p[0], []).append((-score, -a, " ".join(p[1:]).encode(), *cuts[k]))
    return {(lang, k, phrase.decode(), -a, l, r, n[lang], -score) for lang, found in ranked.items()
            for k, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1)}
