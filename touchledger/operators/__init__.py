"""Core DataFrame transformations that turn raw hits into the ranked keyword report."""
