"""Encoders, word vectors, lemmas and stems."""

from __future__ import annotations

import math

import pytest

from tessera.functions.porter import stem as porter_stem


def test_stems_of_the_published_examples():
    pairs = """caresses caress ponies poni ties ti cats cat feed feed agreed agre plastered plaster bled bled motoring motor sing sing
    conflated conflat troubled troubl sized size hopping hop tanned tan falling fall hissing hiss fizzed fizz failing fail filing file
    happy happi sky sky relational relat conditional condit valenci valenc digitizer digit operator oper feudalism feudal hopefulness hope
    triplicate triplic formative form electrical electr goodness good revival reviv allowance allow airliner airlin adjustable adjust
    replacement replac adoption adopt communism commun effective effect probate probat rate rate cease ceas controll control roll roll
    is i as a""".split()
    assert [porter_stem(w) for w in pairs[::2]] == pairs[1::2]
    assert porter_stem("y" * 5000).startswith("yyy")
