"""Repaired conversations against a search through all edits."""

import hashlib
import itertools
import random
import re

from offerflow.llm import structure_repair
from offerflow.llm.structure_repair import repair, repair_reports

# Turns made up for these tests, some of them damaged on purpose.
ROLES = ["user", "assistant", "system", "tool", "", None]
TEXTS = ["Yes.", "No!", "and then", " \n\t ", "", None, "Why?  "]
SCHEMA = "conv_id long, turn long, role string, text string, step string"


def by_search(turns):
    """What `repair_reports` returns for one small conversation, by trying every
    edit of every turn with up to two turns inserted at every place."""
    key = lambda t: ((t[0] is not None, t[0] or 0), t[1] or "", t[2] or "")
    turns = [(turn, role or "", text or "") for turn, role, text in sorted(turns, key=key)]
    faults, seen = [], set()
    for _, role, text in turns:
        rest = re.sub(r"[\x20\x09-\x0D]", "", text)
        faults.append("blank" if not rest else "duplicate" if (role, text) in seen else None if rest[-1] in ".!?" else "truncated")
        seen.add((role, text))
    options = []
    for (_, role, text), fault in zip(turns, faults, strict=True):
        extra = 5 if fault == "truncated" else 0
        found = [(2, "D", [])]
        if fault not in ("blank", "duplicate"):
            found += [(extra, "K", [(role, text)]), *((1 + extra, "R", [(new, text)]) for new in ("user", "assistant"))]
        options.append(found)
    user, assistant = ("user", ""), ("assistant", "")
    gap = [(5 * len(new), "I" * len(new), new) for new in ([], [user], [assistant], [user, assistant], [assistant, user])]
    steps = [gap]
    for found in options:
        steps += [found, gap]
    best = None
    for edits in itertools.product(*steps):
        cost, audit = sum(e[0] for e in edits), "".join(e[1] for e in edits)
        if best and (cost, audit) >= best[:2]:
            continue
        result = [row for e in edits for row in e[2]]
        if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or " " for role, _ in result)):
            best = cost, audit, result
    numbers = [turn for turn, _, _ in turns if turn is not None]
    pairs = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(turns))
    text = "\n".join(f"{role}:{text}" for role, text in best[2])
    return (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0, faults.count("blank"), faults.count("duplicate"),
            faults.count("truncated"), pairs, best[0], best[1], hashlib.sha256(text.encode()).hexdigest())


def test_repairs_are_the_cheapest_of_all(spark):
    rng = random.Random(3)
    conversations = {k: [(rng.choice([None, 0, 1, 2, 5, 5]), rng.choice(ROLES), rng.choice(TEXTS)) for _ in range(rng.randint(1, 3))] for k in range(150)}
    rows = spark.createDataFrame([(k, *turn, "clash") for k, turns in conversations.items() for turn in turns], SCHEMA)
    ids = spark.createDataFrame([(k,) for k in [*conversations, 999]], "conv_id long")
    found = {row[0]: tuple(row)[1:] for row in repair_reports(repair(rows), ids).collect()}
    assert found.pop(999) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert found == {k: by_search(turns) for k, turns in conversations.items()}


def test_long_conversations_are_repaired_in_blocks(spark, monkeypatch):
    roles = ["user", "assistant"]
    turns = [(7, k, roles[k % 2] if k != 500 else "tool", f"Turn {k}.", "") for k in range(1000)] + [(8, 0, "assistant", "Hello.", "")]
    whole = repair(spark.createDataFrame(turns, SCHEMA)).collect()
    monkeypatch.setattr(structure_repair, "BLOCK", 7)
    log = repair(spark.createDataFrame(turns, SCHEMA))
    assert sorted(map(repr, log.collect())) == sorted(map(repr, whole))
    repaired = log.where("conv_id = 7 and edit != 'D'").orderBy("step").collect()
    assert [row.role for row in repaired] == roles * 500 and repaired[500].edit == "R"
    assert [tuple(row) for row in log.where("conv_id = 8").orderBy("step").select("edit", "role", "text").collect()] == [("D", None, None)]


def test_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert repair(none).count() == 0 and repair_reports(repair(none), none).count() == 0
