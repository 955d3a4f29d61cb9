"""Offline stand-ins for the remote model and delivery endpoints.

The ready-made jobs run without network access: these functions answer in
the shape the real services use, deterministically, so the Spark side of
each job (de-duplication, batching, retries, parsing, receipts) runs on the
real tables.  Production callers pass their own clients instead.
"""

from __future__ import annotations

import json
import re


def template_text_model(prompt: str) -> str:
    """A text-generation answer whose first candidate restates the invitation."""
    m = re.search(r"against (.*) on (\d{4}-\d{2}-\d{2})\.$", prompt)
    text = (f"Pack the arena on {m.group(2)} and cheer us on against {m.group(1)}!" if m
            else "Pack the arena and cheer us on!")
    return json.dumps({"candidates": [{"content": {"parts": [{"text": text}]}}]})


# Error-message words that point at each class of rejected CRM row.
ERROR_CLASSES = {
    "lock": ("LOCK", "EXCLUSIVE ACCESS"),
    "duplicate": ("DUPLICATE",),
    "validation": ("INVALID", "REQUIRED", "FIELD", "FORMAT"),
    "permission": ("ACCESS", "PERMISSION", "INSUFFICIENT"),
}


def keyword_classifier(payload: str) -> str:
    """A classification answer ``[[{label, score}, ...]]`` from keyword hits in ``inputs``."""
    text = str(json.loads(payload).get("inputs", "")).upper()
    hits = {label: sum(text.count(w) for w in words) for label, words in ERROR_CLASSES.items()}
    total = sum(hits.values())
    if total == 0:
        return json.dumps([[{"label": "other", "score": 1.0}]])
    ranked = sorted(((h / total, label) for label, h in hits.items() if h), reverse=True)
    return json.dumps([[{"label": label, "score": round(score, 4)} for score, label in ranked]])


def dry_run_sender(batch_seq: int, payload: str):
    """Accept a batch whose payload is valid JSON, as the member API would, without sending it."""
    try:
        doc = json.loads(payload)
    except ValueError:
        return 400, json.dumps({"batch": batch_seq, "error": "payload is not JSON"})
    n = sum(len(v) for v in doc.values() if isinstance(v, list))
    return 200, json.dumps({"batch": batch_seq, "accepted": n})
