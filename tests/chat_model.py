"""Reference implementation of the moderation rules, and builders for synthetic chat records."""

import re
from collections.abc import Iterable, Mapping

from tests.rows import record


def message(sender: str, recipient: str, content: str) -> dict:
    """Build a raw message record."""
    return record(
        "messages", sender, {"from": sender, "to": recipient, "content": content}
    )


def block(owner: str, blocked_id: str, action: str = "block") -> dict:
    """Build a raw block command."""
    return record("blocked_users", owner, {"blocked_id": blocked_id, "action": action})


def make_word_command(word: str, action: str = "add") -> dict:
    """Build a raw word command for the global dictionary."""
    return record("censor-actions", "global", {"word": word, "action": action})


def lower(text: str) -> str:
    """Lowercase ``text`` one code point at a time."""
    return "".join(character.lower()[0] for character in text)


def tokens(text: str | None) -> list[str]:
    """Split on Unicode whitespace. Python's own definition also includes U+001C to U+001F."""
    return re.findall(r"[\S\x1c-\x1f]+", text or "")


def form(token: str) -> str:
    """Normalize a token for dictionary lookup."""
    return lower(token.strip(".,!?;:\"'"))


def expected_delivered_text(msg: Mapping, commands: Iterable[Mapping]) -> str | None:
    """Apply decoded ``commands`` to the decoded ``msg`` and return its text, or None if blocked."""
    is_blocked, banned = False, {}
    sorted_commands = sorted(
        commands, key=lambda c: (c["appended_at"], c["partition_no"], c["log_offset"])
    )
    for command in sorted_commands:
        if command["appended_at"] > msg["appended_at"]:
            break
        key = (command["record_key"] or b"").decode()
        action = command["action"]
        if command["topic"] == "blocked_users" and action in ("block", "unblock"):
            if (key, command["blocked_id"]) == (msg["recipient"], msg["sender"]):
                is_blocked = action == "block"
        elif command["topic"] == "censor-actions" and action in ("add", "remove"):
            if key == "global":
                banned[lower(command["word"])] = action == "add"
    if is_blocked:
        return None
    words = tokens(msg["content"])
    if not any(banned.get(form(word)) for word in words):
        return msg["content"]
    return " ".join(
        "*" * len(word.encode()) if banned.get(form(word)) else word for word in words
    )
