"""Algorithms on undirected graphs whose vertices are BIGINT ids.

Iterative algorithms checkpoint their state to shared storage, so query plans stay short and a lost executor costs at
most the current iteration. Only counts and convergence metrics are collected to the driver.
"""
