"""A plain step-by-step model of the asset computation, for tests only.

It reads the same Parquet tables with pyarrow, walks every change in
``seq`` order with ordinary Python, and states each rule the way the
report definitions do. It shares no code with the Spark jobs, so agreement
between the two is evidence that the window and aggregate formulations are
right.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections import defaultdict

import pyarrow.parquet as pq
import xxhash

RELATIONS = ("table_info", "data_commit_info")
OPS = {"r": "read", "c": "create", "u": "update", "d": "delete"}
B64 = re.compile(r"(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}(?:==)?|[A-Za-z0-9+/]{3}=?)?")
INT = re.compile(r"[+-]?[0-9]+")
LEVELS = ("namespace", "domain", "creator")
NUMBERS = ("partition_counts", "file_counts", "file_total_size", "file_base_count", "file_base_size")


def read(location: str, name: str) -> list[dict]:
    return pq.read_table(f"{location}/{name}.parquet").to_pylist()


def parse_object(text):
    if text is None:
        return None
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def rank(record) -> tuple:
    """Which delivery of a seq stands for the change, if deliveries differ."""
    value, topic = record["value"], record["topic"]
    digest = None
    if value is not None:
        digest = xxhash.xxh64_intdigest(value.encode("utf-8"), seed=42)
        digest = digest - 2**64 if digest >= 2**63 else digest
    return (value is not None, topic is not None, topic or "", digest is not None, digest or 0)


def flag(value) -> bool:
    return value is True or (isinstance(value, str) and value.lower() == "true")


def split_fields(text: str) -> list[str]:
    """Split on commas outside double quotes; a quote toggles the state."""
    fields, current, quoted = [], [], False
    for ch in text:
        if ch == '"':
            quoted = not quoted
            current.append(ch)
        elif ch == "," and not quoted:
            fields.append("".join(current))
            current = []
        else:
            current.append(ch)
    fields.append("".join(current))
    return [f[1:-1] if len(f) >= 2 and f[0] == '"' and f[-1] == '"' else f for f in fields]


def decode_entry(entry):
    """(path, action, size) or a problem string."""
    if entry is None or not B64.fullmatch(entry):
        return "not_base64"
    try:
        text = base64.b64decode(entry + "=" * (-len(entry) % 4)).decode("utf-8", "replace")
    except (binascii.Error, ValueError):
        return "not_base64"
    start, end = text.find("("), text.rfind(")")
    inner = text[start + 1 : end] if start >= 0 and end > start else text
    fields = split_fields(inner)
    if len(fields) < 3 or not INT.fullmatch(fields[2]):
        return "bad_size"
    size = int(fields[2])
    if not -(2**63) <= size < 2**63:
        return "bad_size"
    return fields[0], fields[1], size


class Model:
    """Every intermediate of the asset computation, built eagerly."""

    def __init__(self, location: str, up_to: int | None = None, with_feed: bool = True):
        self.location = location
        feed = read(location, "change_feed") if with_feed else []
        commits = read(location, "commit_snapshot")
        tables = read(location, "table_info_snapshot")
        if up_to is not None:
            feed = [r for r in feed if r["seq"] <= up_to]
            commits = [r for r in commits if r["seq"] <= up_to]
            tables = [r for r in tables if r["seq"] <= up_to]
        self.marks = {
            r["relation"]: r["snapshot_seq"] for r in read(location, "snapshot_marks") if r["relation"] in RELATIONS
        }
        # Distinct feed changes with their first landing.
        self.distinct = {}
        for r in feed:
            seen = self.distinct.get(r["seq"])
            if seen is None:
                self.distinct[r["seq"]] = dict(r)
                continue
            landed = min(seen["landed_at"], r["landed_at"])
            if rank(r) > rank(seen):
                seen.update(r)
            seen["landed_at"] = landed
        self._build_log(commits, tables)
        self._build_commits()
        self._fold()
        self._tables()
        self._groups()

    # -- change log ----------------------------------------------------
    def _build_log(self, commits, tables):
        self.normalized = {}
        self.candidates = []  # (source, seq, relation, op, before, after, front_reason, checked, in_log)
        for seq, r in self.distinct.items():
            env = parse_object(r["value"])
            topic = r["topic"]
            parts = topic.split(".") if topic is not None else []
            relation = parts[2] if len(parts) >= 3 else None
            if env is not None:
                letter = env.get("op")
                op = OPS.get(letter, letter.lower() if isinstance(letter, str) else None)
                before = env.get("before") if isinstance(env.get("before"), dict) else {}
                after = env.get("after") if isinstance(env.get("after"), dict) else {}
                self.normalized[seq] = (relation, op, before, after)
            if env is None:
                reason = "bad_json"
            elif relation not in RELATIONS:
                reason = "unknown_relation"
            elif env.get("op") not in OPS:
                reason = "unknown_op"
            else:
                reason = None
            checked = reason is None and (relation not in self.marks or seq > self.marks[relation])
            in_log = checked and env.get("op") in ("c", "u", "d")
            b, a = self.normalized.get(seq, (None, None, {}, {}))[2:]
            self.candidates.append(("feed", seq, relation, self.normalized.get(seq, (None, None))[1], b, a, reason, checked, in_log))
        snap = {}
        for r in commits:
            snap[(r["seq"], r["commit_id"])] = r
        self.snapshot_rows = []
        for r in snap.values():
            after = {k: v for k, v in r.items() if k != "seq"}
            self.snapshot_rows.append((r["seq"], "data_commit_info", after))
        for r in tables:
            after = {k: v for k, v in r.items() if k != "seq"}
            self.snapshot_rows.append((r["seq"], "table_info", after))
        for seq, rel, after in self.snapshot_rows:
            self.candidates.append(("snapshot", seq, rel, "read", {}, after, None, True, True))
        self.log = sorted(
            [(c[1], c[2], c[3], c[4], c[5]) for c in self.candidates if c[8]], key=lambda x: x[0]
        )
        # Content checks and typed projections.
        self.rejects = {}
        self.table_changes = []
        self.commit_changes = []
        for source, seq, relation, op, before, after, reason, checked, in_log in self.candidates:
            image = after if after else before
            if reason is None and checked:
                reason = self._content_reason(relation, op, before, after, image)
            if reason is not None:
                self.rejects[(source, seq)] = (relation, reason)
            if not in_log:
                continue
            if relation == "table_info" and image.get("table_id") is not None:
                self.table_changes.append(
                    dict(seq=seq, op=op, table_id=image.get("table_id"), table_name=image.get("table_name"),
                         namespace=image.get("table_namespace"), domain=image.get("domain"), creator=image.get("creator"))
                )
            if relation == "data_commit_info" and image:
                files = image.get("file_ops")
                stats = self._file_stats(files)
                self.commit_changes.append(
                    dict(seq=seq, op=op, table_id=image.get("table_id"), partition_desc=image.get("partition_desc"),
                         commit_op=image.get("commit_op"), committed=flag(image.get("committed")),
                         before_committed=True if not before else flag(before.get("committed")),
                         file_ops=files, n_files=stats[0], n_bytes=stats[1], reason=reason)
                )

    def _file_stats(self, files):
        if files is None:
            return None, None
        total = 0
        for e in files:
            d = decode_entry(e)
            if isinstance(d, str):
                return None, None
            total += d[2]
        return len(files), total

    def _content_reason(self, relation, op, before, after, image):
        if not before and not after:
            return "no_image"
        if image.get("table_id") is None:
            return "no_table_id"
        if relation == "data_commit_info":
            files = image.get("file_ops")
            if files is None:
                return "null_file_ops"
            if self._file_stats(files)[0] is None:
                return "bad_entry"
            if op != "delete" and image.get("commit_op") is None:
                return "null_commit_op"
        return None

    def _build_commits(self):
        self.effective = []
        for c in sorted(self.commit_changes, key=lambda c: c["seq"]):
            if c["reason"] is not None or not c["committed"]:
                continue
            if c["op"] == "delete" and c["before_committed"]:
                kind = "retract"
            elif c["commit_op"] == "CompactionCommit":
                kind = "compact"
            else:
                kind = "append"
            self.effective.append(dict(seq=c["seq"], table_id=c["table_id"], partition_desc=c["partition_desc"],
                                       kind=kind, n_files=c["n_files"], n_bytes=c["n_bytes"]))

    # -- fold ----------------------------------------------------------
    def _fold(self):
        state = defaultdict(lambda: [0, 0, 0, 0])
        self.partition_history = []
        for e in self.effective:
            key = (e["table_id"], e["partition_desc"])
            f, s, bf, bs = state[key]
            n, b = e["n_files"], e["n_bytes"]
            if e["kind"] == "retract":
                f, s = f - n, s - b
                if f == 0:
                    bf, bs = 0, 0
            elif e["kind"] == "compact":
                f, s = max(0, f + n), max(0, s + b)
                bf, bs = n, max(0, b)
            else:
                f, s = max(0, f + n), max(0, s + b)
                if f == 0:
                    bf, bs = 0, 0
                else:
                    bf, bs = bf + n, max(0, bs + b)
            state[key] = [f, s, bf, bs]
            self.partition_history.append(dict(table_id=key[0], partition_desc=key[1], seq=e["seq"],
                                               file_counts=f, file_total_size=s, file_base_count=bf, file_base_size=bs))
        self.partitions = {}
        for h in self.partition_history:
            self.partitions[(h["table_id"], h["partition_desc"])] = dict(h, last_seq=h["seq"])

    # -- tables --------------------------------------------------------
    def _tables(self):
        latest = defaultdict(dict)
        self.table_counts_history = []
        for h in self.partition_history:
            parts = latest[h["table_id"]]
            parts[h["partition_desc"]] = h
            self.table_counts_history.append(dict(
                table_id=h["table_id"], seq=h["seq"],
                partition_counts=sum(1 for p in parts.values() if p["file_counts"] != 0),
                **{m: sum(p[m] for p in parts.values()) for m in NUMBERS[1:]},
            ))
        events = defaultdict(list)
        for a in self.table_changes:
            events[a["table_id"]].append((a["seq"], "attr", a))
        for t in self.table_counts_history:
            events[t["table_id"]].append((t["seq"], "num", t))
        self.described = []
        for table_id, evs in events.items():
            attr = num = None
            for seq, side, row in sorted(evs, key=lambda x: x[0]):
                if side == "attr":
                    attr = row
                else:
                    num = row
                if attr is not None and num is not None:
                    self.described.append(dict(
                        table_id=table_id, seq=seq, table_name=attr["table_name"], namespace=attr["namespace"],
                        domain=attr["domain"], creator=attr["creator"], **{k: num[k] for k in NUMBERS},
                    ))
        self.described.sort(key=lambda r: r["seq"])
        numbers = {}
        for t in self.table_counts_history:
            numbers[t["table_id"]] = t
        last_commit = {}
        for e in self.effective:
            last_commit[e["table_id"]] = e["seq"]
        last_attr = {}
        for a in sorted(self.table_changes, key=lambda a: a["seq"]):
            last_attr[a["table_id"]] = a
        self.last_attr = last_attr
        self.table_numbers = numbers
        self.table_assets = {}
        for table_id, a in last_attr.items():
            if table_id in numbers:
                n = numbers[table_id]
                self.table_assets[table_id] = dict(
                    table_id=table_id, table_name=a["table_name"], domain=a["domain"], creator=a["creator"],
                    namespace=a["namespace"], **{k: n[k] for k in NUMBERS}, seq=max(a["seq"], last_commit[table_id]),
                )

    # -- groups --------------------------------------------------------
    def _groups(self):
        self.contrib = {}
        self.active = {}
        for r in self.described:
            for lv in LEVELS:
                g = r[lv]
                if g is None:
                    continue
                key = (lv, g, r["table_id"])
                self.contrib[key] = r
                if r["file_counts"] > 0 and r["file_total_size"] > 0:
                    self.active[key] = True
                elif r["file_counts"] == 0:
                    self.active[key] = False
                else:
                    self.active.setdefault(key, False)
        self.rollups = {}
        for (lv, g, t), r in self.contrib.items():
            acc = self.rollups.setdefault((lv, g), [0, 0, 0, 0, 0, 0])
            acc[0] += 1 if self.active[(lv, g, t)] else 0
            for i, k in enumerate(NUMBERS):
                acc[i + 1] += r[k]


def expected_reports(model: Model, with_priors: bool = True) -> set[tuple]:
    """The four upserted reports in long form, as a set of rows."""
    new_tables = {}
    for r in model.described:
        row = new_tables.setdefault(r["table_id"], {"first": r})
        row["last"] = r
    table = {
        t: (t, v["first"]["table_name"], v["first"]["namespace"], v["first"]["domain"], v["first"]["creator"],
            *[v["last"][k] for k in NUMBERS])
        for t, v in new_tables.items()
    }
    groups = {lv: {g: tuple(v) for (l2, g), v in model.rollups.items() if l2 == lv} for lv in LEVELS}
    if with_priors:
        for r in read(model.location, "prior_table_assets"):
            t = r["table_id"]
            if t in table:
                table[t] = (t, r["table_name"], r["namespace"], r["domain"], r["creator"], *table[t][5:])
            else:
                table[t] = (t, r["table_name"], r["namespace"], r["domain"], r["creator"], *[r[k] for k in NUMBERS])
        names = {"namespace": "prior_namespace_assets", "domain": "prior_domain_assets", "creator": "prior_user_assets"}
        cols = ("table_counts", "partition_counts", "file_counts", "file_total_size", "file_base_counts", "file_base_size")
        for lv, name in names.items():
            for r in read(model.location, name):
                groups[lv].setdefault(r[lv], tuple(r[c] for c in cols))
    out = set()
    for t, (key, name, ns, dom, cre, *nums) in table.items():
        out.add(("table", key, name, ns, dom, cre, None, *nums))
    for lv, rows in groups.items():
        for g, nums in rows.items():
            out.add((lv, g, None, None, None, None, *nums))
    return out
