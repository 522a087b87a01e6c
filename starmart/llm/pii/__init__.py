"""PII detection and redaction using validated regexes (`patterns`) and a skip-chain CRF for free-form PII."""
