"""Demand regression and scoring, title clustering and subject topic models."""
