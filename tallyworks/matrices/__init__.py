"""Collections of sparse and dense matrices stored in tables. Every operation processes all matrices at once."""
