"""Named queries: each reads the raw tables under a root folder and composes operators."""
