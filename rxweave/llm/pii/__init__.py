"""Detects and redacts PII: email addresses, IP addresses, card numbers and phone numbers.

A character-level BiLSTM-CRF tags each text in overlapping windows. Its predictions supplement the
regex matches, which are always kept.
"""

from rxweave.llm.pii.detection import find_personal_data, redact
from rxweave.llm.pii.patterns import KINDS
from rxweave.llm.pii.training import bootstrap_tagger, train_tagger

__all__ = ["KINDS", "bootstrap_tagger", "find_personal_data", "redact", "train_tagger"]
