"""Novel strings beside telling words. All credentials here are made up for the tests."""

import time

from opsight.llm.secret_scan import Novelty, find_secrets, redacted

KEY = "9fQ2xLr7VbT0mZk4Hs8WcYp3"


def found(text):
    return [text[start:end] for start, end, _ in find_secrets(text, Novelty())]


def test_a_telling_word_may_stand_on_either_side():
    assert found(f"{KEY} is the private key") == [KEY] == found(f"the private key is {KEY}")
    assert found(f"{KEY} is the number of the parcel") == []


def test_a_secret_that_holds_a_telling_word_is_found_whole():
    value = "Zr81Tq0vLkeyPw93Xn5Bd72M"
    assert found(f"use the credential {value} there") == [value]
    assert redacted(f"auth {value}.", find_secrets(f"auth {value}.", Novelty())) == "auth [SECRET]."


def test_letters_alone_may_be_a_secret_but_long_words_are_none():
    assert found("the session is QzXvKpWjRtBnGhYmLdFsUcQx") == ["QzXvKpWjRtBnGhYmLdFsUcQx"]
    assert found("a key point is the internationalization of the user-friendly-interface") == []


def test_long_values_and_many_spans_take_time_by_length():
    began = time.monotonic()
    assert len(found("token" * 100_000)) <= 1
    assert len(found(f"key {'0123456789abcdef' * 2} {KEY} " * 5_000)) >= 5_000
    assert time.monotonic() - began < 30
