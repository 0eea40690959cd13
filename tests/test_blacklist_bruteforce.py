"""The closed-form blacklist against a literal batch-by-batch replay."""

from collections import defaultdict

import pytest

from shopbeam.jobs import ads as J
from shopbeam.jobs import streams as JS
from shopbeam.plans import ads_sql as S
from tests.compare import duck, duck_rows


def replay(clicks, seeds, threshold, edits=()):
    """``edits`` are (batch, user): bans made by hand, which hold from the next batch on."""
    banned = set(seeds)
    counters = defaultdict(int)
    by_batch = defaultdict(list)
    for batch_no, user, ad in clicks:
        by_batch[batch_no].append((user, ad))
    bans = {}
    for b in sorted(by_batch):
        for made, user in edits:
            if made < b and user not in banned:
                banned.add(user)
                bans[user] = made
        for user, ad in by_batch[b]:
            if user not in banned:
                counters[(user, ad)] += 1
        for (user, ad), n in counters.items():
            if n >= threshold and user not in banned:
                banned.add(user)
                bans[user] = b
    banned |= {user for _, user in edits}
    return counters, bans, banned


@pytest.mark.parametrize("folder_name,threshold", [("sf0.01", 100), ("sf0.01", 20), ("odd", 100)])
def test_replay_matches_bruteforce(spark, data_root, folder_name, threshold):
    folder = f"{data_root}/{folder_name}"
    con = duck(folder)
    clicks = duck_rows(con, f"""WITH c AS ({S.ADS_LOG_DECODE_SQL})
        SELECT CAST(floor(epoch_us(broker_time) / 5000000) AS BIGINT), user_id, ad_id FROM c""")
    seeds = [r[0] for r in duck_rows(con, "SELECT user_id FROM blacklist_seed")]
    counters, bans, banned = replay(clicks, seeds, threshold)

    got = {(r.user_id, r.ad_id): (r.click_count, r.banned)
           for r in J.blacklist_replay(spark, folder, threshold).collect()}
    want = {k: (n, k[0] in banned) for k, n in counters.items() if n > 0}
    assert got == want

    got_bans = {r.user_id: (r.source, r.ban_batch) for r in J.blacklist_bans(spark, folder, threshold).collect()}
    want_bans = {u: ("seed", None) for u in seeds}
    want_bans.update({u: ("threshold", b) for u, b in bans.items()})
    assert got_bans == want_bans


@pytest.mark.parametrize("folder_name,threshold", [("sf0.01", 20), ("odd", 100)])
def test_live_edits_match_bruteforce(spark, data_root, folder_name, threshold):
    folder = f"{data_root}/{folder_name}"
    con = duck(folder)
    clicks = duck_rows(con, f"""WITH c AS ({S.ADS_LOG_DECODE_SQL})
        SELECT CAST(floor(epoch_us(broker_time) / 5000000) AS BIGINT), user_id, ad_id FROM c""")
    edits = duck_rows(con, f"""SELECT CAST(floor(epoch_us(edited_at) / 5000000) AS BIGINT), trim(user_id)
        FROM read_parquet('{folder}/blacklist_edits.parquet') ORDER BY 1""")
    seeds = [r[0] for r in duck_rows(con, "SELECT user_id FROM blacklist_seed")]
    counters, _, banned = replay(clicks, seeds, threshold, edits)
    got = {(r.user_id, r.ad_id): (r.click_count, r.banned)
           for r in JS.blacklist_live_edits(spark, folder, threshold).collect()}
    assert got == {k: (n, k[0] in banned) for k, n in counters.items()}
    unedited, _, _ = replay(clicks, seeds, threshold)
    assert sum(counters.values()) < sum(unedited.values())


class HeldState:
    """Stands in for Spark's state of one user between micro-batches."""

    exists, get = False, None

    def update(self, value):
        self.exists, self.get = True, value


def _fed(threshold, *micro_batches):
    """The last rows reported for one user whose (slot, ad) rows come in these micro-batches; no ad is an edit."""
    import pandas as pd

    from shopbeam.streaming.blacklist import _update

    state, update = HeldState(), _update(threshold)
    for rows in micro_batches:
        frame = pd.DataFrame(rows, columns=["batch_no", "ad_id"]).assign(clicks=1)
        found = list(update(("u",), iter([frame]), state))
    return pd.concat(found)[["ad_id", "click_count", "banned", "ban_batch"]].values.tolist()


def test_banning_slot_cut_across_micro_batches_counts_in_full():
    # Made-up clicks of one user: slot 7 arrives in two pieces, slot 8 after the ban.
    assert _fed(3, [(7, "a")] * 3, [(7, "a"), (7, "a"), (8, "a")]) == [["a", 5, True, 7]]


def test_edit_bans_a_user_who_was_counted_before():
    # Made-up clicks: the ban made in slot 8 lets slot 8 count in full and drops slot 9.
    assert _fed(9, [(7, "a")], [(8, None), (8, "a"), (9, "a"), (9, "b")]) == [["a", 2, True, 8]]
    # A user whom nobody has counted yet is reported without an ad.
    assert [row[2:] for row in _fed(9, [(8, None)])] == [[True, 8]]
