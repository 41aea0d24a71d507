"""The Data Vault layer and the customer snapshot: insert-only history, loaded incrementally."""
