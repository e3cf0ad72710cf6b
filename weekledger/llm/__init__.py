"""Operators for preparing language-model training data.

One module per operator; ``spans`` and ``storage`` hold what they share.
Nothing outside this subpackage imports it.
"""
