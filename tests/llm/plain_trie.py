"""A prefix trie worked out one conversation at a time, to compare with."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict


def ordered_turns(rows) -> dict[int, list[tuple[str, str]]]:
    """Role and text of each conversation's turns, in order, from rows (conv_id, turn, role, text)."""
    own = defaultdict(list)
    for conv, turn, role, text in rows:
        own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    return {conv: [t[2:] for t in sorted(turns)] for conv, turns in own.items()}


def plain_trie(paths: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """All nodes, as the columns of the trie table."""
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv in sorted(paths):
        path = tuple(paths[conv])
        for d in range(len(path) + 1):
            members[path[:d]].append(conv)
            if d:
                children[path[: d - 1]].add(path[:d])
        ends[path].append(conv)
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        below = children[path]
        leaves[path] = sum(leaves[b] for b in below) or 1
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        saved[path] = sum(saved[b] for b in below) + (len(members[path]) - 1) * words
    return {
        (m[0], len(p), members[p[:-1]][0] if p else None, len(m), len(children[p]), leaves[p], saved[p],
         hashlib.sha256(",".join(map(str, ends[p])).encode()).hexdigest())
        for p, m in members.items()
    }
