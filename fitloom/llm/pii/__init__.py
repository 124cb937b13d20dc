"""PII detection using fixed rules, plus a skip-chain conditional random field for entities the rules cannot match."""
