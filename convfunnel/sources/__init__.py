"""Reads and writes: conversion logs, the shard store, exports, profiles."""
