import random
import re
from functools import lru_cache
from itertools import product

from hangar.llm import repair

SOUND = re.compile(r"(s?(ua)+)?\Z")


def search(initials, faults):
    """Cheapest (cost, audit) by trying every edit at every place, with no notion of a target length."""

    @lru_cache(None)
    def best(i, last, inserted):
        options = [(0, "")] if i == len(initials) and last in ("", "a") else []
        following = {"": "u", "s": "u", "u": "a", "a": "u"}[last]

        def add(cost, letter, rest):
            options.append((cost + rest[0], letter + rest[1]))

        if inserted < 3:
            add(5, "I", best(i, following, inserted + 1))
        if i < len(initials):
            add(2, "D", best(i + 1, last, inserted))
            if faults[i] not in "bd":
                extra = 5 * (faults[i] == "t")
                if initials[i] == following or (initials[i] == "s" and not last):
                    add(extra, "K", best(i + 1, initials[i], inserted))
                if initials[i] != following:
                    add(1 + extra, "R", best(i + 1, following, inserted))
        return min(options, default=(10 ** 6, ""))

    return best(0, "", 0)


def test_all_short_conversations_match_a_search():
    for n in range(4):
        for initials in product("sua ", repeat=n):
            for faults in product("-tb", repeat=n):
                case = "".join(initials), "".join(faults)
                assert repair.cheapest_edits(*case) == search(*case), case


def test_longer_conversations_match_a_search():
    made = random.Random(3)
    for _ in range(1500):
        n = made.randrange(4, 12)
        case = "".join(made.choices("suax", [1, 6, 6, 1], k=n)), "".join(made.choices("-tbd", [6, 2, 1, 1], k=n))
        cost, audit = repair.cheapest_edits(*case)
        assert (cost, audit) == search(*case), case
        turns = [({"s": "system", "u": "user", "a": "assistant"}.get(i, "x"), "") for i in case[0]]
        assert SOUND.match("".join(role[0] for role, _ in repair.apply_edits(turns, audit)))


def test_a_long_conversation_keeps_a_narrow_band():
    initials = "s" + "ua" * 1000
    faults = "-" * 500 + "b" + "-" * 1500
    cost, audit = repair.cheapest_edits(initials, faults)
    assert cost == 4 and len(audit) == 2001 and audit.count("D") == 2


def test_repaired_turns_faults_and_gaps(spark):
    # Invented turns, some of them damaged on purpose.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 1, "user", "Hi!"), (1, 4, "assistant", "Hello."),
            (2, None, "user", "Why?"), (2, 3, None, "Because."), (2, 5, "assistant", None),
            (3, 0, "user", " \t"), (4, 0, "user", "Cut in the mid"), (4, 1, "assistant", "Fine."), (None, 0, "user", "Lost.")]
    turns = spark.createDataFrame([(*r, "k") for r in rows], "conv_id long, turn long, role string, text string, present string")
    listed = spark.createDataFrame([(1,), (5,), (5,), (None,)], "conv_id long")
    got = {r.conv_id: r for r in repair.repaired_conversations(turns, listed).collect()}

    def facts(conv):
        r = got[conv]
        return r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, [(t.role, t.text) for t in r.repaired]

    assert sorted(got) == [1, 2, 3, 4, 5]
    assert facts(1) == (2, 0, 1, 0, 1, 2, "KKDK", [("system", "Be kind."), ("user", "Hi!"), ("assistant", "Hello.")])
    assert facts(2) == (1, 1, 0, 0, 2, 3, "KRD", [("user", "Why?"), ("assistant", "Because.")])
    assert facts(3) == (0, 1, 0, 0, 0, 2, "D", [])
    assert facts(4) == (0, 0, 0, 1, 0, 4, "DD", [])
    assert facts(5) == (0, 0, 0, 0, 0, 0, "", [])
    assert repair.repaired_conversations(turns.limit(0)).count() == 0
