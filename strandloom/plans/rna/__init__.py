"""Jobs for gene counts and splice junctions."""
