"""Approximate analytics: sketches, samples and lightweight statistical models."""
