from basketwave.cli import main

main()
