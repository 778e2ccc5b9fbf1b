"""Tests for the corpus operators. All texts, conversations, numbers and addresses are synthetic."""
