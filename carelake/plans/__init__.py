"""The nightly job and its stages: extract, transform, publish and validate, plus the exports."""
