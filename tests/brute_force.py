"""Brute-force Python reference implementations for results that SQL cannot express."""

import json
import math
import re
from collections import Counter
from decimal import Decimal

import numpy as np

from matinee.tables import USERS

_INTEGER_BITS = {"age": 31, "occupation": 31, "dataset_user_id": 63}


def parse_json_object(text: str | None) -> dict | None:
    """Parse a strictly valid JSON object without precision loss; return None for other input."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        parsed = json.loads(
            text or "", parse_float=Decimal, parse_constant=reject_constant
        )
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def matches_search(search_text: str, value: str | None) -> bool:
    """Return whether ``value`` matches the SQL LIKE pattern ``%search_text%``, ignoring case."""
    wildcards = {"%": ".*", "_": "."}
    tokens = re.findall(r"\\.|.", f"%{search_text.lower()}%", re.DOTALL)
    regex = "".join(wildcards.get(token) or re.escape(token[-1]) for token in tokens)
    return value is not None and bool(re.fullmatch(regex, value.lower(), re.DOTALL))


def get_valid_embeddings(rows: list[dict], id_col: str) -> dict[int, np.ndarray]:
    return {
        row[id_col]: np.array(row["embedding"])
        for row in rows
        if len(row["embedding"]) == 32
        and all(
            value is not None and math.isfinite(value) for value in row["embedding"]
        )
    }


def rank_targets(
    query: np.ndarray, targets: dict, metric: str = "l2"
) -> list[tuple[int, float]]:
    """Return (id, score) for every target, best first, breaking ties by ascending id."""
    matrix = np.array(list(targets.values())).reshape(len(targets), len(query))
    scores = np.square(matrix - query).sum(axis=1) if metric == "l2" else matrix @ query
    sign = 1 if metric == "l2" else -1
    return sorted(
        zip(targets, scores.tolist()), key=lambda hit: (sign * hit[1], hit[0])
    )


def edit_accounts_serially(users: list[dict], requests: list[dict]) -> list[dict]:
    """Apply account requests sequentially and return the resulting accounts, sorted by id."""
    accounts = {user["id"]: dict(user) for user in users}
    created = []
    last_id = max(accounts, default=0)

    def get_logins(account: dict) -> list[tuple]:
        return [
            (name, account[name]) for name in ("username", "email") if name in account
        ]

    login_counts = Counter(login for user in users for login in get_logins(user))
    for request in sorted(requests, key=lambda request: request["seq"]):
        kind, fields = request["kind"], _parse_account_form(request["form"] or {})
        if kind == "account_create" and fields is not None:
            if not any(
                login_counts[login]
                for login in get_logins(fields)
                if login[1] is not None
            ):
                last_id += 1
                created.append(dict.fromkeys(USERS.columns) | fields | {"id": last_id})
                login_counts.update(get_logins(fields))
        elif account := accounts.get(request["account_id"]):
            login_counts.subtract(get_logins(account))
            if kind == "account_delete":
                del accounts[account["id"]]
                continue
            if kind == "account_update" and fields is not None:
                if (
                    fields.get("username") is None
                    or not login_counts["username", fields["username"]]
                ):
                    account.update(fields)
            login_counts.update(get_logins(account))
    return sorted([*accounts.values(), *created], key=lambda account: account["id"])


def _parse_account_form(form: dict) -> dict | None:
    """Cast form values to their column types, or return None if any value is invalid."""
    fields = {name: text for name, text in form.items() if name in USERS.attributes}
    for name, text in fields.items():
        if text is None:
            continue
        if bits := _INTEGER_BITS.get(name):
            if (
                not re.fullmatch("-?[0-9]+", text)
                or not -(2**bits) <= int(text) < 2**bits
            ):
                return None
            fields[name] = int(text)
        elif len(text) > USERS.max_lengths[name]:
            return None
    return fields
