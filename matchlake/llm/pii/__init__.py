"""PII detection in text: email addresses, IP addresses, card numbers and phone numbers.

`patterns` matches their plain formats. `candidates` finds loosely formatted and obfuscated ones, and
`detector` classifies those with gradient-boosted trees, for which `examples` can generate training data.
"""
