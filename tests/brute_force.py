"""Brute-force reference implementations for results that are hard to express in SQL."""

from collections import defaultdict
from datetime import date

from tests.plain_readers import get_current_transactions
from tests.tables import group_rows, read_table

CLOSING_DAY = date(2025, 6, 30)
CANCELLATION_PREFIX = "(Cancellation) "


def normalize_text(text):
    return (text or "").strip().lower()


def is_pending(row):
    return normalize_text(row["received"]) == "false"


def read_complete_entries(folder, *required_columns):
    entries = get_current_transactions(read_table(folder, "ledger_entries"))
    return [
        entry
        for entry in entries
        if all(entry[name] is not None for name in required_columns)
    ]


def match_cancellations(folder):
    entries = read_complete_entries(
        folder, "txn_id", "owner_id", "entity_id", "type", "trade_date", "value"
    )
    entries.sort(
        key=lambda entry: (
            entry["trade_date"],
            entry["type"].startswith(CANCELLATION_PREFIX),
            entry["src_order"],
        )
    )
    stacks, matches = defaultdict(list), []
    for entry in entries:
        match_key = (
            entry["owner_id"],
            entry["entity_id"],
            entry["type"].removeprefix(CANCELLATION_PREFIX),
            abs(entry["value"]),
        )
        if not entry["type"].startswith(CANCELLATION_PREFIX):
            stacks[match_key].append(entry)
            continue
        original = stacks[match_key].pop() if stacks[match_key] else None
        match = {
            "cancel_id": entry["txn_id"],
            "original_id": original and original["txn_id"],
            "days_to_cancel": original
            and (entry["trade_date"] - original["trade_date"]).days,
        }
        matches.append(
            match
            | dict(zip(["owner_id", "entity_id", "base_type", "amount"], match_key))
        )
    return matches


def connected_components(keys_by_node):
    """Yield the members of each connected component, where nodes that share a key are connected."""
    nodes_by_key = defaultdict(set)
    for node, keys in keys_by_node.items():
        for key in keys:
            nodes_by_key[key].add(node)
    unvisited = set(keys_by_node)
    while unvisited:
        members = [unvisited.pop()]
        for node in members:
            neighbors = {
                other
                for key in keys_by_node[node]
                for other in nodes_by_key.pop(key, ())
            } & unvisited
            members += neighbors
            unvisited -= neighbors
        yield members


def investment_clusters(folder):
    rows = {row.pop("src_order"): row for row in read_table(folder, "register_rows")}
    keys_by_row = {}
    for row_id, row in rows.items():
        if any(value is not None for value in row.values()):
            name_key = normalize_text(row["top_owner"]), normalize_text(
                row["investment" if is_pending(row) else "instrument"]
            )
            keys_by_row[row_id] = [
                key
                for key in (name_key, (row["owner_id"], row["entity_id"]))
                if not {None, ""} & set(key)
            ]
    clusters = []
    for members in connected_components(keys_by_row):
        is_open = any(
            normalize_text(rows[row_id]["fully_funded"])
            in ("false", "0", "0.0", "no", "n")
            for row_id in members
        )
        cluster = {
            "cluster_id": min(members),
            "cluster_rows": len(members),
            "is_open": is_open,
        }
        clusters += [{"src_order": row_id} | cluster for row_id in members]
    return clusters


def households(folder):
    keys_by_owner = {}
    for (owner,), rows in group_rows(
        read_table(folder, "register_rows"), "owner_id"
    ).items():
        keys = {
            (column, normalize_text(row[column]))
            for row in rows
            for column in ("account", "top_owner_id")
        }
        keys_by_owner[owner] = {
            key for key in keys if key[1] not in ("", "nan", "none")
        }
    keys_by_owner.pop(None, None)
    assignments = []
    for members in connected_components(keys_by_owner):
        family_ids = {
            key
            for owner in members
            for key in keys_by_owner[owner]
            if key[0] == "top_owner_id"
        }
        household = {
            "household_id": min(members),
            "owners": len(members),
            "family_ids": len(family_ids),
        }
        assignments += [{"owner_id": owner} | household for owner in members]
    return assignments


def cash_flows(folder):
    """Return each position's cash flows as (days until CLOSING_DAY, amount) pairs."""
    signs = {
        "Buy": -1,
        "Contribution": -1,
        "Transfer In": -1,
        "Sell": 1,
        "Distribution": 1,
    }
    signs |= {CANCELLATION_PREFIX + txn_type: -sign for txn_type, sign in signs.items()}
    flows = defaultdict(list)
    for entry in read_complete_entries(
        folder, "owner_id", "entity_id", "trade_date", "value"
    ):
        days = (CLOSING_DAY - entry["trade_date"]).days
        if entry["type"] in signs and days >= 0:
            flows[entry["owner_id"], entry["entity_id"]].append(
                (days, signs[entry["type"]] * abs(entry["value"]))
            )
    for holding in read_table(folder, "holding_snapshots"):
        position = holding["owner_id"], holding["entity_id"]
        if (
            holding["snapshot_date"] == CLOSING_DAY
            and holding["market_value"] is not None
            and position in flows
        ):
            flows[position].append((0, holding["market_value"]))
    return flows


def trigrams(name):
    text = "".join(filter(str.isalnum, (name or "").lower()))
    return {text[start : start + 3] for start in range(len(text) - 2)}


def similarity(left_name, right_name):
    left = trigrams(left_name)
    right = trigrams(right_name)
    return len(left & right) / len(left | right) if left and right else 0.0
