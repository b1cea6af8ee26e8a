from reelspark.cli import main

main()
