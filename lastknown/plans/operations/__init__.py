"""Jobs for running sensor types in production."""
