import hashlib
import random
import re
from itertools import product

import pytest

from feedpulse.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, cost int, fault string"
SOUND = re.compile(r"(s?(ua)+)?")


def brute_force(initials, faults):
    """The least (cost, letters) of all edits with up to two inserted turns in each gap."""
    best = None
    for inserted in product(["", "u", "a", "ua", "au"], repeat=len(initials) + 1):
        for edits in product(*[["D"] if f in ("blank", "duplicate") else ["D", "K", "Ru", "Ra"] for f in faults]):
            cost, letters, roles = 2 * len("".join(inserted)), "I" * len(inserted[0]), inserted[0]
            for edit, initial, fault, more in zip(edits, initials, faults, inserted[1:]):
                cost += {"D": 3, "K": 0}.get(edit, 2) + (fault == "truncated" and edit != "D")
                letters += edit[0] + "I" * len(more)
                roles += {"D": "", "K": initial or "?"}.get(edit, edit[1:]) + more
            if SOUND.fullmatch(roles) and (best is None or (cost, letters) < best):
                best = cost, letters
    return best


def test_edit_is_the_cheapest_of_all():
    random.seed(3)
    cases = [list(x) for n in range(3) for x in product("sua", repeat=n)] + [random.choices(["s", "u", "a", " ", ""], [2, 5, 5, 1, 1], k=3) for _ in range(60)]
    for initials in cases:
        faults = random.choices([None, "blank", "duplicate", "truncated"], [6, 1, 1, 2], k=len(initials))
        assert repair.cheapest_edit(initials, faults) == brute_force(initials, faults), (initials, faults)
    assert repair.cheapest_edit(["u", "a"] * 2000, [None] * 4000) == (0, "K" * 4000)


# Made up for the test: damaged chats, with null and repeated turn numbers and a null conversation.
TURNS = [
    (1, 0, "user", "Hi."), (1, 1, "assistant", "Yes"), (1, 4, "user", " \n"), (1, 5, "user", "Hi."), (1, 5, "user", "So?"),
    (2, None, "system", "Be brief."), (2, None, "user", None), (3, 7, None, "What?"), (3, 9, "assistant", "é😀! "), (None, 1, "assistant", "Lost."),
    *[(4, i, "assistant" if i % 2 else "user", f"Turn {i}.") for i in range(600)],
]


def test_edits_give_the_repaired_transcript(spark):
    df = spark.createDataFrame([(*t, 1, "x") for t in TURNS], SCHEMA).repartition(5)
    rows = sorted(repair.repair_conversations(df).where("conv_id IS NULL OR conv_id < 4").collect(), key=lambda r: (r.conv_id or 0, r.step))
    assert [(r.conv_id, r.edit, r.role, r.text) for r in rows] == [
        (None, "I", "user", ""), (None, "K", "assistant", "Lost."),
        (1, "K", "user", "Hi."), (1, "K", "assistant", "Yes"), (1, "D", "user", " \n"), (1, "D", "user", "Hi."), (1, "K", "user", "So?"), (1, "I", "assistant", ""),
        (2, "D", "system", "Be brief."), (2, "D", "user", ""), (3, "R", "user", "What?"), (3, "K", "assistant", "é😀! "),
    ]


def test_report(spark):
    df = spark.createDataFrame([(*t, 1, "x") for t in TURNS], SCHEMA).repartition(5)
    ids = spark.createDataFrame([(i,) for i in (1, 1, 2, 3, 4, 5, None)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in repair.repair_report(df, ids).collect()}
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert got == {
        None: (0, 0, 0, 0, 0, 2, "IK", digest("user:", "assistant:Lost.")),
        1: (2, 1, 1, 1, 2, 9, "KKDDKI", digest("user:Hi.", "assistant:Yes", "user:So?", "assistant:")),
        2: (0, 1, 0, 0, 0, 6, "DD", digest()),
        3: (1, 0, 0, 0, 1, 2, "RK", digest("user:What?", "assistant:é😀! ")),
        4: (0, 0, 0, 0, 0, 0, "K" * 600, digest(*[f"{r}:{x}" for c, _, r, x in TURNS if c == 4])),
        5: (0, 0, 0, 0, 0, 0, "", digest()),
    }


@pytest.mark.parametrize("action", [repair.repair_conversations, lambda df: repair.repair_report(df, df)])
def test_no_turns(spark, action):
    assert action(spark.createDataFrame([], SCHEMA)).count() == 0
