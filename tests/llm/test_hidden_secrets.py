"""Secrets in encoded text. All secrets here are made up for the tests."""

from __future__ import annotations

import base64

from carestar.llm.secrets import hidden_secrets

SECRET = "password=Abcd1234efgh"


def test_every_place_of_a_repeated_secret():
    once = base64.b64encode(SECRET.encode()).decode()
    twice = base64.b64encode(once.encode()).decode()
    text = f"a: {once}; b: {once}; c: {twice}"
    places = [(text.index(once), 0), (text.rindex(once), 0), (text.index(twice), len(twice) - len(once))]
    assert hidden_secrets(text, []) == [(at, at + len(once) + more, 0) for at, more in places]
