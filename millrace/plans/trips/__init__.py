"""Taxi trips: cleaning, features, demand reports and fare models."""
